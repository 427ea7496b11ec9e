SELECT day AS transaction_date,
       row_number() OVER (PARTITION BY day ORDER BY units DESC, product_id)::INTEGER AS rank,
       product_id, units
FROM (SELECT day, product_id, sum(product_quantity)::BIGINT AS units
      FROM decoded WHERE day IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10
