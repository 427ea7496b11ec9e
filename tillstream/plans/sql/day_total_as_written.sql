SELECT day AS transaction_date,
       sum(total_amount) FILTER (transaction_date = last_written) AS total_sales,
       sum(total_amount) AS declared_sales
FROM (SELECT *, first_value(transaction_date) OVER (
                    PARTITION BY day ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
                ) AS last_written
      FROM counted)
GROUP BY day
