SELECT transaction_id,
       CASE WHEN expected_amount IS NULL OR isfinite(total_amount) IS NOT TRUE THEN 'incomplete'
            WHEN total_amount - expected_amount > 0.005 THEN 'over'
            WHEN expected_amount - total_amount > 0.005 THEN 'under' END AS finding,
       total_amount, expected_amount
FROM (SELECT *, if(isfinite(product_price), product_price * product_quantity, NULL) AS expected_amount
      FROM txn_history)
WHERE finding IS NOT NULL
