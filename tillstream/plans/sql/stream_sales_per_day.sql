SELECT day AS transaction_date, sum(total_amount) AS total_sales FROM counted GROUP BY ALL
