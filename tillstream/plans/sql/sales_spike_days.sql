WITH sales AS (
    SELECT * FROM dated_history WHERE product_category IS NOT NULL
), calendar AS (
    SELECT product_category,
           unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM sales))::DATE
               AS day
    FROM (SELECT DISTINCT product_category FROM sales)
), counts AS (
    SELECT product_category AS category, day AS sales_date, count(transaction_id) AS transactions,
           (median(count(transaction_id)) OVER (
               PARTITION BY product_category, isodow(day) ORDER BY day
               ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))::BIGINT AS usual
    FROM calendar LEFT JOIN sales USING (product_category, day)
    GROUP BY product_category, day
)
SELECT *, CASE WHEN transactions >= 3 * usual THEN 'spike'
               WHEN 3 * transactions <= usual THEN 'drop' END AS finding
FROM counts
WHERE sales_date >= (SELECT min(day) + 49 FROM sales) AND usual > 0 AND finding IS NOT NULL
