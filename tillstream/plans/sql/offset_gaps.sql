SELECT msg_partition, lag(msg_offset) OVER earlier + 1 AS first_missing,
       msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER earlier - 1 AS missing_offsets,
       lag(msg_time) OVER earlier AS time_before, msg_time AS time_after
FROM txn_messages
WINDOW earlier AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_offsets > 0
