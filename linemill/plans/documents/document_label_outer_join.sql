SELECT coalesce(d.doc_id, l.doc_id) AS doc_id,
       CASE WHEN d.doc_id IS NULL THEN 'label_only'
            WHEN l.doc_id IS NULL THEN 'text_only'
            ELSE 'both' END AS side,
       CASE WHEN d.doc_id IS NOT NULL THEN
           len(regexp_extract_all(coalesce(text, ''), '[^\t-\r\x1c-\x1f\x{85}\p{Z}]+'))::INTEGER
       END AS n_words,
       toxic
FROM documents AS d
FULL JOIN labels AS l ON d.doc_id = l.doc_id
