SELECT transaction_date, category, sum(total_sales) AS total_sales,
       count(msg_offset) AS new_messages
FROM (SELECT transaction_date, category, total_sales, NULL AS msg_offset FROM stored_category_totals
      UNION ALL
      SELECT day, product_category, total_amount, msg_offset FROM counted_since_commits)
GROUP BY ALL
