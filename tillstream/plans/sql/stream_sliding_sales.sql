SELECT to_timestamp(quarter * 900) AS window_start, to_timestamp(quarter * 900 + 3600) AS window_end,
       product_category AS category, count(*) AS messages, sum(total_amount) AS total_sales
FROM (SELECT *, floor(epoch_ms(transaction_date) / 900000) - unnest(range(4)) AS quarter
      FROM counted)
GROUP BY ALL
