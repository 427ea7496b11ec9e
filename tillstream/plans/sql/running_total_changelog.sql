SELECT msg_partition, msg_offset, product_category AS category,
       sum(total_amount) OVER (PARTITION BY product_category ORDER BY arrival) AS category_total,
       sum(total_amount) OVER (PARTITION BY year(day), month(day) ORDER BY arrival) AS month_total,
       sum(total_amount) OVER (PARTITION BY transaction_date ORDER BY arrival) AS millisecond_total
FROM (SELECT *, row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset) AS arrival
      FROM counted)
