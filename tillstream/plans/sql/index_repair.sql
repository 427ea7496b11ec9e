WITH compared AS (
    SELECT doc_id,
           list_sum([d.transaction_id IS DISTINCT FROM h.transaction_id,
                     d.product_id IS DISTINCT FROM h.product_id,
                     d.product_name IS DISTINCT FROM h.product_name,
                     d.product_category IS DISTINCT FROM h.product_category,
                     d.product_price <> coalesce(h.product_price, 0),
                     d.product_quantity <> coalesce(h.product_quantity, 0),
                     d.product_brand IS DISTINCT FROM h.product_brand,
                     d.total_amount <> coalesce(h.total_amount, 0),
                     d.currency IS DISTINCT FROM h.currency,
                     d.customer_id IS DISTINCT FROM h.customer_id,
                     d.transaction_date IS DISTINCT FROM date_trunc('ms', h.transaction_date),
                     d.payment_method IS DISTINCT FROM h.payment_method]::INTEGER[])::INTEGER
               AS differing_fields
    FROM decoded_documents AS d JOIN txn_history AS h ON h.transaction_id = d.doc_id
)
SELECT coalesce(i.doc_id, transaction_id) AS doc_id,
       CASE WHEN i.doc_id IS NULL THEN 'add'
            WHEN transaction_id IS NULL THEN 'delete'
            ELSE 'replace' END AS action,
       differing_fields
FROM txn_history
FULL JOIN index_documents AS i ON i.doc_id = transaction_id
LEFT JOIN compared ON compared.doc_id = i.doc_id
WHERE differing_fields IS DISTINCT FROM 0
