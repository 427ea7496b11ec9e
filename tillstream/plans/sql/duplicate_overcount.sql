SELECT day AS transaction_date, count(*) AS messages, sum(total_amount) AS counted_sales,
       count(*) FILTER (superseded) AS superseded_messages,
       sum(if(superseded, total_amount, 0)) AS superseded_sales,
       sum(if(superseded, 0, total_amount)) AS net_sales
FROM (SELECT *, transaction_id IS NOT NULL AND row_number() OVER (
                    PARTITION BY transaction_id
                    ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) > 1 AS superseded
      FROM counted)
GROUP BY day
