SELECT msg_partition, msg_offset, outcome AS reason, field_name,
       octet_length(msg_value) AS value_bytes
FROM outcomes
WHERE doc_id IS NULL AND outcome NOT IN ('decoded', 'dropped')
