SELECT 'transactions' AS target, transaction_id AS row_key, total_amount AS amount FROM latest
UNION ALL
SELECT 'search_index', transaction_id, total_amount FROM latest_documents
UNION ALL
SELECT 'sales_per_category', day || '|' || product_category, sum(total_amount)
FROM counted GROUP BY ALL
UNION ALL
SELECT 'sales_per_day', day::VARCHAR, sum(total_amount) FROM counted GROUP BY ALL
UNION ALL
SELECT 'sales_per_month', strftime(day, '%Y-%m'), sum(total_amount) FROM counted GROUP BY ALL
