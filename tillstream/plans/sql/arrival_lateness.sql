WITH banded AS (
    SELECT timezone('UTC', msg_time)::DATE AS arrival_date, total_amount,
           (epoch_us(msg_time) - epoch_us(transaction_date)) / 1e6 AS delay,
           CASE WHEN delay < 0 THEN 'early' WHEN delay < 60 THEN 'minute'
                WHEN delay < 3600 THEN 'hour' WHEN delay < 86400 THEN 'day'
                WHEN delay < 604800 THEN 'week' ELSE 'later' END AS band
    FROM decoded
    WHERE day IS NOT NULL
)
SELECT arrival_date, band, count(*) AS messages, sum(total_amount) AS total_sales,
       count(*) / sum(count(*)) OVER (PARTITION BY arrival_date) AS share
FROM banded
GROUP BY arrival_date, band
