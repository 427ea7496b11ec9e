WITH days AS (
    SELECT product_id, currency, day, product_price AS price
    FROM dated_history
    WHERE product_id IS NOT NULL AND currency IS NOT NULL
      AND product_price > 0 AND isfinite(product_price)
    GROUP BY product_id, currency, day, product_price
    QUALIFY row_number() OVER (PARTITION BY product_id, currency, day
                               ORDER BY count(*) DESC, product_price) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, currency ORDER BY day)
              - row_number() OVER (PARTITION BY product_id, currency, price ORDER BY day) AS run
    FROM days
)
SELECT product_id, currency, min(day) AS first_day, max(day) AS last_day,
       count(*) AS selling_days, price,
       lag(price) OVER (PARTITION BY product_id, currency ORDER BY min(day)) AS previous_price
FROM runs
GROUP BY product_id, currency, price, run
