SELECT *, timezone('UTC', transaction_date)::DATE AS day
FROM txn_history
WHERE transaction_date IS NOT NULL
