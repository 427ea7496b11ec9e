WITH objects AS (
    SELECT msg_time, payload,
           ['transactionId', 'productId', 'productName', 'productCategory', 'productPrice',
            'productQuantity', 'productBrand', 'totalAmount', 'currency', 'customerId',
            'transactionDate', 'paymentMethod'] AS known_fields
    FROM payloads
    WHERE doc_id IS NULL AND json_type(payload) = 'OBJECT'
), fields AS (
    SELECT *, lower(json_type(payload, '/' || field_name)) AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(payload) || known_fields)) AS field_name
          FROM objects)
)
SELECT field_name,
       CASE WHEN kind IS NULL THEN 'absent'
            WHEN kind = 'varchar' THEN 'string'
            WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
            ELSE kind END AS json_type,
       field_name IN known_fields AS known,
       count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM fields
GROUP BY ALL
