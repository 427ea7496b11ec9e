-- Every payload with the outcome of decoding it and its twelve columns.
WITH members AS (
    SELECT *,
           payload ->> '$.transactionId' AS transaction_id,
           payload ->> '$.productId' AS product_id,
           payload ->> '$.productName' AS product_name,
           payload ->> '$.productCategory' AS product_category,
           payload ->> '$.productPrice' AS price_text,
           payload ->> '$.productQuantity' AS quantity_text,
           payload ->> '$.productBrand' AS product_brand,
           payload ->> '$.totalAmount' AS amount_text,
           payload ->> '$.currency' AS currency,
           payload ->> '$.customerId' AS customer_id,
           payload ->> '$.transactionDate' AS date_text,
           payload ->> '$.paymentMethod' AS payment_method,
           '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?' AS number_form,
           '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?' AS local_form
    FROM payloads
), numbers AS (
    SELECT *,
           if(regexp_full_match(price_text, number_form), try_cast(price_text AS DOUBLE), NULL)
               AS price,
           if(regexp_full_match(amount_text, number_form), try_cast(amount_text AS DOUBLE), NULL)
               AS amount,
           if(regexp_full_match(quantity_text, number_form),
              try_cast(trunc(try_cast(quantity_text AS DOUBLE)) AS INTEGER), NULL) AS quantity,
           CASE WHEN regexp_full_match(date_text, '-?(0|[1-9]\d*)')
                THEN try(timezone('UTC', epoch_ms(date_text::BIGINT)))
                WHEN regexp_full_match(date_text, local_form)
                THEN try_cast(date_text || 'Z' AS TIMESTAMPTZ)
                WHEN regexp_full_match(date_text, local_form || '(Z|[+-]\d\d:?\d\d)')
                THEN try_cast(date_text AS TIMESTAMPTZ)
           END AT TIME ZONE 'UTC' AS moment
    FROM members
), checked AS (
    SELECT *,
           list_min(
               list_filter(['transactionId', 'productId', 'productName', 'productCategory',
                            'productBrand', 'currency', 'customerId', 'paymentMethod'],
                           lambda field: json_type(payload, '$.' || field) IN ('OBJECT', 'ARRAY'))
               || [if(price_text IS NOT NULL AND isfinite(price) IS NOT TRUE, 'productPrice', NULL),
                   if(amount_text IS NOT NULL AND isfinite(amount) IS NOT TRUE, 'totalAmount', NULL),
                   if(quantity_text IS NOT NULL AND quantity IS NULL, 'productQuantity', NULL),
                   if(date_text IS NOT NULL AND (year(moment) BETWEEN 1 AND 9999) IS NOT TRUE,
                      'transactionDate', NULL)]
           ) AS field_name
    FROM numbers
)
SELECT doc_id, msg_partition, msg_offset, msg_time, msg_key, msg_value, payload, field_name,
       CASE WHEN msg_value IS NULL AND doc_id IS NULL THEN 'tombstone'
            WHEN payload IS NULL THEN 'malformed'
            WHEN json_type(payload) = 'NULL' THEN 'dropped'
            WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
            WHEN field_name IS NOT NULL THEN 'bad_field'
            ELSE 'decoded' END AS outcome,
       transaction_id, product_id, product_name, product_category,
       coalesce(price, 0) AS product_price, coalesce(quantity, 0) AS product_quantity,
       product_brand, coalesce(amount, 0) AS total_amount, currency, customer_id,
       timezone('UTC', date_trunc('millisecond', moment)) AS transaction_date, payment_method,
       moment::DATE AS day
FROM checked
