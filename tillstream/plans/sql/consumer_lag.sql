SELECT consumer_group, msg_partition, committed_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER ((msg_offset >= committed_offset) IS NOT FALSE) AS unread_messages,
       min(msg_time) FILTER ((msg_offset >= committed_offset) IS NOT FALSE) AS oldest_unread
FROM (SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM offset_commits)) AS consumer_group
      FROM txn_messages)
LEFT JOIN commits_in_force USING (consumer_group, msg_partition)
GROUP BY consumer_group, msg_partition, committed_offset
