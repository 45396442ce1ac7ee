WITH terms AS (
    SELECT ((term_hash % 1000 + 1000) % 1000)::INTEGER AS bucket, term, count(*) AS n
    FROM {{hashed_lemmas}}
    GROUP BY ALL
)
SELECT bucket,
       count(term) AS n_terms,
       coalesce(sum(n), 0)::BIGINT AS n_tokens,
       first(term ORDER BY n DESC, term) AS top_term,
       max(n) AS top_term_n
FROM (SELECT range::INTEGER AS bucket FROM range(1000))
LEFT JOIN terms USING (bucket)
GROUP BY bucket
