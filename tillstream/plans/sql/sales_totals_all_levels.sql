WITH sales AS (
    SELECT day, product_category, coalesce(total_amount, 0) AS amount
    FROM dated_history WHERE product_category IS NOT NULL
)
SELECT 'category' AS level, day AS transaction_date, product_category AS category,
       NULL::INTEGER AS year, NULL::INTEGER AS month,
       sum(amount) AS total_sales, count(*) AS transactions
FROM sales GROUP BY day, product_category
UNION ALL
SELECT 'day', day, NULL, NULL, NULL, sum(amount), count(*) FROM sales GROUP BY day
UNION ALL
SELECT 'month', NULL, NULL, year(day)::INTEGER, month(day)::INTEGER, sum(amount), count(*)
FROM sales GROUP BY year(day), month(day)
