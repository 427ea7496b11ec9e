-- The messages that the transaction table takes.
SELECT * FROM decoded
WHERE transaction_id IS NOT NULL
  AND greatest(length(transaction_id), length(product_id), length(product_name),
               length(product_category), length(product_brand), length(currency),
               length(customer_id), length(payment_method)) <= 255
