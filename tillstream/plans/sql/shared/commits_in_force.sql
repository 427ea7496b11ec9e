SELECT consumer_group, msg_partition, committed_offset
FROM offset_commits
QUALIFY row_number() OVER (PARTITION BY consumer_group, msg_partition
                           ORDER BY committed_at DESC, committed_offset DESC) = 1
