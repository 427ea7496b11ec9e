WITH days AS (
    SELECT day, count(transaction_id) AS transactions, coalesce(sum(total_amount), 0) AS total_sales
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
          FROM dated_history)
    LEFT JOIN dated_history USING (day)
    GROUP BY day
)
SELECT day AS sales_date, transactions, total_sales,
       avg(total_sales) OVER (ORDER BY day ROWS 6 PRECEDING) AS average_7_days,
       sum(total_sales) OVER (PARTITION BY year(day), month(day) ORDER BY day) AS month_to_date
FROM days
