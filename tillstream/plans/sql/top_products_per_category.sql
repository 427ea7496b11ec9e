SELECT year, month, category,
       row_number() OVER (PARTITION BY year, month, category
                          ORDER BY total_sales DESC, product_id)::INTEGER AS rank,
       product_id, total_sales, units, buyers
FROM (SELECT year(day)::INTEGER AS year, month(day)::INTEGER AS month, product_category AS category,
             product_id, round(round(100 * coalesce(sum(total_amount), 0), 5)) / 100 AS total_sales,
             coalesce(sum(product_quantity), 0)::BIGINT AS units,
             count(DISTINCT customer_id) AS buyers
      FROM dated_history
      WHERE product_category IS NOT NULL AND product_id IS NOT NULL
      GROUP BY ALL)
QUALIFY rank <= 5
