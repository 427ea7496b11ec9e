SELECT msg_partition, count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(DISTINCT msg_key) AS distinct_keys, max(key_messages) AS busiest_key_messages,
       count(*) / avg(count(*)) OVER () AS load
FROM (SELECT *, count(msg_key) OVER (PARTITION BY msg_partition, msg_key) AS key_messages
      FROM txn_messages)
GROUP BY msg_partition
