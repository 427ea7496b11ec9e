WITH backwards AS (
    SELECT *, lag(committed_offset) OVER (PARTITION BY consumer_group, msg_partition
                                          ORDER BY committed_at, committed_offset) AS previous_offset
    FROM offset_commits
    QUALIFY committed_offset < previous_offset
), amounts AS (
    SELECT msg_partition, msg_offset, total_amount
    FROM txn_messages LEFT JOIN counted USING (msg_partition, msg_offset)
)
SELECT consumer_group, backwards.msg_partition, committed_at, committed_offset, previous_offset,
       count(msg_offset) AS reread_messages,
       round(round(100 * coalesce(sum(total_amount), 0), 5)) / 100 AS reread_sales
FROM backwards
LEFT JOIN amounts
       ON amounts.msg_partition = backwards.msg_partition
      AND msg_offset >= committed_offset AND msg_offset < previous_offset
GROUP BY ALL
