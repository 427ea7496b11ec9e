WITH RECURSIVE links AS (
    SELECT a, b
    FROM (SELECT customer_id, unnest([product_id, came_from]) AS a,
                 unnest([came_from, product_id]) AS b
          FROM product_steps)
    GROUP BY a, b
    HAVING count(DISTINCT customer_id) >= 3
), reach(origin, product_id) AS (
    SELECT DISTINCT product_id, product_id
    FROM dated_history ANTI JOIN links ON a = product_id AND b < a
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
    UNION
    SELECT origin, b FROM reach JOIN links ON a = product_id WHERE b > origin
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reach
GROUP BY product_id
