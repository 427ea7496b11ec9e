WITH early AS (
    SELECT * FROM storable WHERE msg_time < TIMESTAMPTZ '2024-12-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY transaction_id
                               ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
), backfilled AS (
    SELECT transaction_id, timezone('UTC', transaction_date)::DATE AS day, product_category,
           coalesce(total_amount, 0) AS total_amount
    FROM (SELECT * FROM early
          UNION ALL BY NAME
          SELECT * FROM txn_history ANTI JOIN early USING (transaction_id))
), streamed AS (
    SELECT * FROM (SELECT 'transactions' AS target, * FROM storable
                   UNION ALL SELECT 'search_index', * FROM decoded WHERE transaction_id IS NOT NULL
                   UNION ALL SELECT 'totals', * FROM counted)
    WHERE msg_time >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
), written AS (
    SELECT unnest(['transactions', 'search_index', 'totals']) AS target, * FROM backfilled
    UNION ALL BY NAME
    SELECT * FROM streamed
), sales AS (
    SELECT day, product_category, total_amount FROM written
    WHERE target = 'totals' AND day IS NOT NULL AND product_category IS NOT NULL
)
SELECT target, transaction_id AS row_key, total_amount AS amount
FROM written WHERE target <> 'totals'
QUALIFY row_number() OVER (PARTITION BY target, transaction_id
                           ORDER BY msg_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1
UNION ALL
SELECT 'sales_per_category', day || '|' || product_category, sum(total_amount)
FROM sales GROUP BY ALL
UNION ALL
SELECT 'sales_per_day', day::VARCHAR, sum(total_amount) FROM sales GROUP BY ALL
UNION ALL
SELECT 'sales_per_month', strftime(day, '%Y-%m'), sum(total_amount) FROM sales GROUP BY ALL
