WITH frequencies AS (
    SELECT bucket,
           (SELECT count(*) FROM {{comment_records_load}}) AS n_records,
           count(line_id) AS doc_freq
    FROM (SELECT range::INTEGER AS bucket FROM range(1000))
    LEFT JOIN {{comment_tfidf}} USING (bucket)
    GROUP BY bucket
)
SELECT *, ln((n_records + 1) / (doc_freq + 1)) AS idf FROM frequencies
