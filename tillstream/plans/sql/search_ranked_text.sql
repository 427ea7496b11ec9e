WITH tokens AS (
    SELECT doc_id, lower(unnest(regexp_extract_all(product_name, '[\pL\p{Nd}]+'))) AS word
    FROM decoded_documents
), lengths AS (
    SELECT doc_id, count(*) / avg(count(*)) OVER () AS relative_length, count(*) OVER () AS corpus
    FROM tokens GROUP BY doc_id
), postings AS (
    SELECT doc_id, word, count(*) AS repeats, count(*) OVER (PARTITION BY word) AS holders
    FROM tokens GROUP BY doc_id, word
), searches AS (
    SELECT search_text, unnest(split(search_text, ' ')) AS word
    FROM unnest(['copper kettle', 'lantern', 'folding oak easel']) AS texts(search_text)
)
SELECT search_text, doc_id, count(*)::INTEGER AS matched_terms,
       sum(ln(1 + (corpus - holders + 0.5) / (holders + 0.5))
           * 2.2 * repeats / (repeats + 1.2 * (0.25 + 0.75 * relative_length))) AS score
FROM searches JOIN postings USING (word) JOIN lengths USING (doc_id)
GROUP BY search_text, doc_id
