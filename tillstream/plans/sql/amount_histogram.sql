SELECT *, sum(transactions) OVER (PARTITION BY currency ORDER BY bucket_start)
          / sum(transactions) OVER (PARTITION BY currency) AS cumulative_share
FROM (SELECT currency, floor(total_amount / 50) * 50 AS bucket_start, count(*) AS transactions
      FROM txn_history WHERE isfinite(total_amount) GROUP BY ALL)
