WITH sales AS (
    SELECT day, product_category, coalesce(total_amount, 0) AS amount
    FROM dated_history WHERE product_category IS NOT NULL
), fresh(target, row_key, amount) AS (
    SELECT 'sales_per_category', day || '|' || product_category, sum(amount) FROM sales GROUP BY ALL
    UNION ALL
    SELECT 'sales_per_day', day::VARCHAR, sum(amount) FROM sales GROUP BY ALL
    UNION ALL
    SELECT 'sales_per_month', strftime(day, '%Y-%m'), sum(amount) FROM sales GROUP BY ALL
), stale(target, row_key, total_sales) AS (
    SELECT 'sales_per_category', transaction_date || '|' || category, total_sales
    FROM stored_category_totals
    UNION ALL
    SELECT 'sales_per_day', transaction_date::VARCHAR, total_sales FROM stored_day_totals
    UNION ALL
    SELECT 'sales_per_month', printf('%04d-%02d', sales_year, sales_month), total_sales
    FROM stored_month_totals
)
SELECT target, row_key, coalesce(amount, total_sales) AS total_sales,
       CASE WHEN stale.row_key IS NULL THEN 'inserted'
            WHEN fresh.row_key IS NULL THEN 'kept'
            ELSE 'replaced' END AS action
FROM stale FULL JOIN fresh USING (target, row_key)
