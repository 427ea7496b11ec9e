WITH counts AS (
    SELECT field_name, field_value, count(*) AS documents
    FROM (SELECT unnest(['productCategory', 'productBrand', 'currency', 'paymentMethod',
                         'customerId']) AS field_name,
                 unnest([product_category, product_brand, currency, payment_method,
                         customer_id]) AS field_value
          FROM decoded_documents)
    GROUP BY ALL
), ranked AS (
    SELECT *, if(field_value IS NULL, NULL, row_number() OVER (
                  PARTITION BY field_name
                  ORDER BY field_value IS NULL, documents DESC, field_value))::INTEGER AS rank
    FROM counts
)
SELECT field_name, field_value, rank, documents,
       (sum(if(rank > 10, documents, 0)) OVER field)::BIGINT AS other_documents,
       (sum(if(rank IS NULL, documents, 0)) OVER field)::BIGINT AS missing_documents
FROM ranked
WINDOW field AS (PARTITION BY field_name)
QUALIFY rank <= 10
