SELECT timezone('UTC', msg_time)::DATE AS arrival_date, msg_partition, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (msg_value IS NULL) AS tombstones,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM txn_messages
GROUP BY ALL
