WITH phases(phase, ends) AS (
    VALUES ('stopped', TIMESTAMPTZ '2024-12-01 00:00:00Z'), ('resumed', TIMESTAMPTZ 'infinity')
), stored AS (
    SELECT phase, 'transactions' AS target,
           last(total_amount ORDER BY msg_time, msg_partition, msg_offset) AS amount
    FROM storable JOIN phases ON msg_time < ends GROUP BY phase, transaction_id
    UNION ALL
    SELECT phase, 'search_index', last(total_amount ORDER BY msg_time, msg_partition, msg_offset)
    FROM decoded JOIN phases ON msg_time < ends
    WHERE transaction_id IS NOT NULL GROUP BY phase, transaction_id
    UNION ALL
    SELECT phase, 'sales_per_category', sum(total_amount)
    FROM counted JOIN phases ON msg_time < ends GROUP BY phase, day, product_category
    UNION ALL
    SELECT phase, 'sales_per_day', sum(total_amount)
    FROM counted JOIN phases ON msg_time < ends GROUP BY phase, day
    UNION ALL
    SELECT phase, 'sales_per_month', sum(total_amount)
    FROM counted JOIN phases ON msg_time < ends GROUP BY phase, year(day), month(day)
)
SELECT phase, target, count(*) AS row_count, sum(amount) AS amount_sum FROM stored GROUP BY ALL
