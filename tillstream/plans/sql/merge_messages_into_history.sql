WITH unchanged AS (SELECT * FROM latest INTERSECT SELECT * FROM txn_history)
SELECT * EXCLUDE (day),
       CASE WHEN transaction_id NOT IN (SELECT transaction_id FROM txn_history) THEN 'inserted'
            WHEN transaction_id NOT IN (SELECT transaction_id FROM latest) THEN 'kept'
            WHEN transaction_id IN (SELECT transaction_id FROM unchanged) THEN 'unchanged'
            ELSE 'updated' END AS action
FROM merged
