WITH deliveries AS (
    SELECT msg_partition, msg_offset, sent_key, min(reported_at) AS first_reported
    FROM delivery_reports
    WHERE error_text IS NULL AND msg_partition IS NOT NULL AND msg_offset IS NOT NULL
    GROUP BY ALL
), extents AS (
    SELECT msg_partition, min(msg_offset) AS lowest, max(msg_offset) AS highest
    FROM txn_messages GROUP BY ALL
)
SELECT msg_partition, msg_offset, sent_key,
       CASE WHEN msg_time IS NOT NULL THEN 'other_key'
            WHEN lowest < msg_offset AND msg_offset < highest THEN 'lost'
            ELSE 'out_of_range' END AS finding,
       first_reported
FROM deliveries
LEFT JOIN txn_messages USING (msg_partition, msg_offset)
LEFT JOIN extents USING (msg_partition)
WHERE msg_time IS NULL OR msg_key IS DISTINCT FROM encode(sent_key)
