SELECT day AS transaction_date, product_category AS category, sum(total_amount) AS total_sales
FROM counted
GROUP BY ALL
