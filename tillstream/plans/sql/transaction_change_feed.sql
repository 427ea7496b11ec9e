WITH timeline AS (
    SELECT *,
           to_json(struct_pack(currency, customer_id, payment_method, product_brand,
                               product_category, product_id, product_name, product_price,
                               product_quantity, total_amount, transaction_date)) AS content,
           lag(content) OVER earlier AS previous, lag(total_amount) OVER earlier AS old_amount
    FROM (SELECT * FROM storable UNION ALL BY NAME SELECT * FROM txn_history)
    WINDOW earlier AS (PARTITION BY transaction_id
                       ORDER BY msg_time NULLS FIRST, msg_partition, msg_offset)
)
SELECT msg_partition, msg_offset, transaction_id,
       if(previous IS NULL, 'insert', 'update') AS operation,
       array_to_string(
           list_filter(json_keys(previous),
                       lambda field: json_extract(content, field) <> json_extract(previous, field)),
           ',') AS changed_columns,
       old_amount, total_amount AS new_amount
FROM timeline
WHERE msg_offset IS NOT NULL AND content IS DISTINCT FROM previous
