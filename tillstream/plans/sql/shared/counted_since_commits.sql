SELECT counted.*
FROM counted
LEFT JOIN commits_in_force AS starts
       ON starts.msg_partition = counted.msg_partition AND consumer_group = 'sales-loader'
WHERE committed_offset IS NULL OR msg_offset >= committed_offset
