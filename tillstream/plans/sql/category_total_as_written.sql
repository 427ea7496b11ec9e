SELECT product_category AS category,
       first(day ORDER BY msg_time, msg_partition, msg_offset) AS transaction_date,
       sum(total_amount) AS total_sales
FROM counted
GROUP BY product_category
