SELECT * FROM outcomes WHERE outcome = 'decoded' AND doc_id IS NULL
