SELECT msg_partition, msg_offset, msg_time, octet_length(msg_value) AS value_bytes
FROM txn_messages
QUALIFY msg_key IS NULL
     OR (msg_value IS NOT NULL
         AND msg_offset = max(msg_offset) OVER (PARTITION BY msg_partition, msg_key))
