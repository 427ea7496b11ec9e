SELECT grouping(period, category, currency, payment_method)::INTEGER AS rolled_up,
       period, category, currency, payment_method,
       count(*) AS transactions, count(DISTINCT customer_id) AS buyers,
       sum(amount) AS total_sales, avg(amount) AS average_amount
FROM (SELECT *, strftime(timezone('UTC', transaction_date), '%Y-%m') AS period,
             product_category AS category, coalesce(total_amount, 0) AS amount
      FROM txn_history)
GROUP BY CUBE (period, category, currency, payment_method)
HAVING count(*) > 0
