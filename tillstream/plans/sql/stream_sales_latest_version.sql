SELECT timezone('UTC', transaction_date)::DATE AS transaction_date, product_category AS category,
       count(*) AS transactions, round(round(100 * sum(total_amount), 5)) / 100 AS total_sales
FROM latest
WHERE transaction_date IS NOT NULL AND product_category IS NOT NULL
GROUP BY ALL
