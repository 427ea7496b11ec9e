WITH counts AS (
    SELECT column_name, text, count(*) AS n
    FROM txn_history UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        transaction_id, product_id, product_name, product_category, product_brand, currency,
        customer_id, payment_method))
    GROUP BY ALL
)
SELECT column_name,
       sum(if(text IS NULL, n, 0))::BIGINT AS null_count,
       sum(if(trim(text, ' ') = '', n, 0))::BIGINT AS blank_count,
       count(text) AS distinct_count,
       count(DISTINCT lower(trim(text, ' '))) AS folded_count,
       max(length(text))::INTEGER AS max_length,
       first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
       max(n) FILTER (text IS NOT NULL) AS top_count
FROM counts
GROUP BY column_name
