SELECT day AS transaction_date,
       sum(if(late, 0, total_amount)) AS closed_sales,
       sum(if(late, total_amount, 0)) AS late_sales,
       count(*) FILTER (late) AS late_messages
FROM (SELECT *, timezone('UTC', msg_time) >= day + INTERVAL 48 HOURS AS late FROM counted)
GROUP BY ALL
