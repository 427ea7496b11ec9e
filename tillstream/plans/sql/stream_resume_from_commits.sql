WITH fresh AS (
    SELECT day AS transaction_date, sum(total_amount) AS sales
    FROM counted_since_commits GROUP BY ALL
)
SELECT transaction_date, coalesce(sales, total_sales) AS total_sales, sales IS NOT NULL AS written
FROM stored_day_totals FULL JOIN fresh USING (transaction_date)
