SELECT msg_partition, msg_offset, 'transactions' AS target,
       if(transaction_id IS NULL, 'missing_id', 'text_too_long') AS reason, transaction_id
FROM decoded ANTI JOIN storable USING (msg_partition, msg_offset)
UNION ALL
SELECT msg_partition, msg_offset, 'totals',
       CASE WHEN day IS NULL THEN 'missing_date'
            WHEN product_category IS NULL THEN 'missing_category'
            ELSE 'text_too_long' END,
       transaction_id
FROM decoded ANTI JOIN counted USING (msg_partition, msg_offset)
UNION ALL
SELECT msg_partition, msg_offset, 'search_index', 'missing_id', transaction_id
FROM decoded WHERE transaction_id IS NULL
