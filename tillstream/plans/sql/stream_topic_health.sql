SELECT timezone('UTC', date_trunc('hour', timezone('UTC', msg_time))) AS hour_start,
       count(*) AS messages,
       count(*) FILTER (outcome = 'decoded') AS decoded,
       count(*) FILTER (outcome = 'dropped') AS dropped,
       count(*) FILTER (outcome NOT IN ('decoded', 'dropped')) AS quarantined,
       count(*) FILTER (outcome = 'decoded' AND transaction_id IS NULL) AS without_id,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM outcomes
WHERE doc_id IS NULL
GROUP BY ALL
