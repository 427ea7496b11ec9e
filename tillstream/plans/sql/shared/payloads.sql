-- Message values and index documents; `payload` is null unless the text is standard JSON.
SELECT *,
       CASE WHEN json_valid(text)
             AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'),
                                    '(?i)nan|inf|,\s*[\]}]')
            THEN text END AS payload
FROM (SELECT *, try(decode(msg_value)) AS text FROM txn_messages
      UNION ALL BY NAME
      SELECT doc_id, doc_source AS text FROM index_documents)
