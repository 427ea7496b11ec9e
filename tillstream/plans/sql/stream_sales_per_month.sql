SELECT year(day)::INTEGER AS year, month(day)::INTEGER AS month, sum(total_amount) AS total_sales
FROM counted
GROUP BY ALL
