SELECT coalesce(strftime(timezone('UTC', transaction_date), '%Y-%m'), 'unknown') AS period,
       count(*) AS documents, coalesce(sum(total_amount), 0) AS amount_sum,
       coalesce(sum(length(product_name)), 0)::BIGINT AS name_length,
       8 * count(*) - count(product_id) - count(product_name) - count(product_category)
           - count(product_brand) - count(currency) - count(customer_id)
           - count(transaction_date) - count(payment_method) AS null_fields
FROM txn_history
GROUP BY ALL
