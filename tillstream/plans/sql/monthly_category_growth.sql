WITH months AS (
    SELECT product_category AS category, date_trunc('month', day) AS opening,
           round(round(100 * coalesce(sum(total_amount), 0), 5)) / 100 AS sales
    FROM dated_history WHERE product_category IS NOT NULL GROUP BY ALL
)
SELECT now.category, year(now.opening)::INTEGER AS year, month(now.opening)::INTEGER AS month,
       now.sales AS total_sales,
       now.sales / month_before.sales AS month_ratio, now.sales / year_before.sales AS year_ratio
FROM months AS now
LEFT JOIN months AS month_before
       ON month_before.category = now.category AND sign(month_before.sales) = 1
      AND month_before.opening = now.opening - INTERVAL 1 MONTH
LEFT JOIN months AS year_before
       ON year_before.category = now.category AND sign(year_before.sales) = 1
      AND year_before.opening = now.opening - INTERVAL 1 YEAR
