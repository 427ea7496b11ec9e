SELECT time_zone, timezone(time_zone, transaction_date)::DATE AS local_date,
       count(*) AS transactions, coalesce(sum(total_amount), 0) AS total_sales
FROM (SELECT *, unnest(['UTC', 'Europe/London', 'America/New_York', 'Asia/Kolkata']) AS time_zone
      FROM dated_history WHERE product_category IS NOT NULL)
GROUP BY ALL
