WITH amounts(level, period, stored, detail) AS (
    SELECT 'day', transaction_date::VARCHAR, coalesce(total_sales, 0), NULL FROM stored_day_totals
    UNION ALL
    SELECT 'day', transaction_date::VARCHAR, NULL, coalesce(total_sales, 0)
    FROM stored_category_totals
    UNION ALL
    SELECT 'month', printf('%04d-%02d', sales_year, sales_month), coalesce(total_sales, 0), NULL
    FROM stored_month_totals
    UNION ALL
    SELECT 'month', strftime(transaction_date, '%Y-%m'), NULL, coalesce(total_sales, 0)
    FROM stored_day_totals
)
SELECT level, period,
       CASE WHEN sum(stored) IS NULL THEN 'no_total'
            WHEN sum(detail) IS NULL THEN 'no_detail'
            WHEN abs(sum(stored) - sum(detail)) > 0.005 THEN 'differs' END AS finding,
       sum(stored) AS stored_total, sum(detail) AS detail_total
FROM amounts
GROUP BY level, period
HAVING finding IS NOT NULL
