WITH items AS (
    SELECT DISTINCT customer_id, day, product_id,
           count(DISTINCT customer_id) OVER (PARTITION BY product_id) AS buyers
    FROM dated_history
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND product_quantity > 0
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       count(DISTINCT customer_id) AS customers,
       customers / a.buyers AS share_of_a, customers / b.buyers AS share_of_b
FROM items AS a JOIN items AS b USING (customer_id, day)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING customers >= 3
