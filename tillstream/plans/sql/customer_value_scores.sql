SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INTEGER
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // count(*) OVER ())::INTEGER
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INTEGER
           AS spend_score
FROM (SELECT customer_id, max(day) AS last_day, count(*) AS transactions,
             round(round(100 * sum(if(isfinite(total_amount), total_amount, 0)), 5)) / 100
                 AS total_spent
      FROM dated_history WHERE customer_id IS NOT NULL GROUP BY ALL)
