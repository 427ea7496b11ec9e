SELECT weekday, hour, count(transaction_id) AS transactions, count(DISTINCT customer_id) AS buyers,
       coalesce(sum(total_amount), 0) AS total_sales
FROM (SELECT (range // 24 + 1)::INTEGER AS weekday, (range % 24)::INTEGER AS hour FROM range(168))
LEFT JOIN txn_history ON isodow(timezone('UTC', transaction_date)) = weekday
                     AND hour(timezone('UTC', transaction_date)) = hour
GROUP BY weekday, hour
