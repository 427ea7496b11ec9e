SELECT doc_id, row_number() OVER newest AS position, (row_number() OVER newest + 9) // 10 AS page,
       transaction_date, customer_id, total_amount
FROM decoded_documents
WHERE currency = 'EUR' AND payment_method IN ('card', 'wallet') AND total_amount >= 100
  AND day BETWEEN DATE '2024-09-01' AND DATE '2024-09-30'
WINDOW newest AS (ORDER BY transaction_date DESC, doc_id)
