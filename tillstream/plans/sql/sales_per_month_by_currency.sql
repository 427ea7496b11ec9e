SELECT year(day)::INTEGER AS year, month(day)::INTEGER AS month, currency, count(*) AS transactions,
       sum(if(total_amount > 0 AND NOT isnan(total_amount), total_amount, 0)) AS gross_sales,
       sum(if(total_amount < 0, total_amount, 0)) AS refunds,
       coalesce(sum(total_amount), 0) AS total_sales
FROM dated_history
WHERE product_category IS NOT NULL
GROUP BY ALL
