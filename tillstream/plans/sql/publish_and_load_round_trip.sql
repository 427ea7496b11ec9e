SELECT timezone('UTC', transaction_date)::DATE AS transaction_date, product_category AS category,
       sum(printf('%.2f', product_price)::DOUBLE * product_quantity) AS total_sales
FROM outbox_records
WHERE isfinite(product_price) AND product_quantity IS NOT NULL AND length(product_category) <= 255
  AND year(timezone('UTC', transaction_date)) BETWEEN 1 AND 9999
GROUP BY ALL
