SELECT row_number() OVER (ORDER BY doc_id)::INTEGER AS position, doc_id, doc_source,
       count(*) OVER () AS total_hits
FROM index_documents
QUALIFY position <= 10
