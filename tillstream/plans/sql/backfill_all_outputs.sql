WITH sales AS (
    SELECT day, product_category, coalesce(total_amount, 0) AS amount
    FROM merged WHERE day IS NOT NULL AND product_category IS NOT NULL
)
SELECT unnest(['transactions', 'search_index']) AS target, transaction_id AS row_key,
       coalesce(total_amount, 0) AS amount
FROM merged
UNION ALL
SELECT 'sales_per_category', day || '|' || product_category, sum(amount) FROM sales GROUP BY ALL
UNION ALL
SELECT 'sales_per_day', day::VARCHAR, sum(amount) FROM sales GROUP BY ALL
UNION ALL
SELECT 'sales_per_month', strftime(day, '%Y-%m'), sum(amount) FROM sales GROUP BY ALL
