-- The last message of each id, however long its texts.
SELECT * FROM decoded
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id
                           ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
