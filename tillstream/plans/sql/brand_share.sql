WITH brands AS (
    SELECT product_category AS category, product_brand, sum(total_amount) AS sales,
           row_number() OVER (PARTITION BY product_category
                              ORDER BY product_brand IS NULL,
                                       round(round(100 * sum(total_amount), 5)) DESC,
                                       product_brand) AS place
    FROM txn_history
    WHERE product_category IS NOT NULL AND total_amount > 0 AND isfinite(total_amount)
    GROUP BY product_category, product_brand
), sliced AS (
    SELECT *, if(product_brand IS NULL, 6, least(place, 6))::INTEGER AS slice FROM brands
)
SELECT category, slice, min(product_brand) FILTER (slice < 6) AS brand, sum(sales) AS total_sales,
       sum(sales) / sum(sum(sales)) OVER (PARTITION BY category) AS share
FROM sliced
GROUP BY category, slice
