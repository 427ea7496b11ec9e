SELECT timezone('UTC', reported_at)::DATE AS report_date, msg_partition, error_text,
       error_text IS NULL AS delivered, count(*) AS reports,
       count(DISTINCT sent_key) AS distinct_keys, max(reported_at) AS last_reported
FROM (SELECT DISTINCT * FROM delivery_reports)
GROUP BY ALL
