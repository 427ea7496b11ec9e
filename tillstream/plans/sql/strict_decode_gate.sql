WITH judged AS (
    SELECT msg_partition, msg_offset, outcome,
           outcome NOT IN ('decoded', 'dropped')
           OR NOT list_has_all(['transactionId', 'productId', 'productName', 'productCategory',
                                'productPrice', 'productQuantity', 'productBrand', 'totalAmount',
                                'currency', 'customerId', 'transactionDate', 'paymentMethod'],
                               json_keys(payload)) AS bad
    FROM outcomes
    WHERE doc_id IS NULL
)
SELECT msg_partition, stop_offset,
       count(*) FILTER (outcome = 'decoded' AND (msg_offset < stop_offset) IS NOT FALSE) AS passed,
       count(*) FILTER (msg_offset >= stop_offset) AS blocked,
       count(*) FILTER (bad) AS bad_messages
FROM (SELECT *, min(if(bad, msg_offset, NULL)) OVER (PARTITION BY msg_partition) AS stop_offset
      FROM judged)
GROUP BY msg_partition, stop_offset
