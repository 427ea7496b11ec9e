SELECT transaction_id, count(*) AS messages,
       count(*) FILTER (msg_key IS NULL) AS null_keys,
       count(*) FILTER (msg_key <> encode(transaction_id)) AS wrong_keys,
       count(DISTINCT msg_partition) AS partitions
FROM decoded
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING null_keys > 0 OR wrong_keys > 0 OR partitions > 1
