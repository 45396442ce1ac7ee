WITH baseline AS {{hashed_lemmas}},
texts AS (SELECT DISTINCT comment_id AS id, received_at::DATE AS day, text FROM comment_feed),
lemmas AS (SELECT day, term FROM {{text_lemmas}} JOIN texts USING (id)),
terms AS (
    SELECT day, term, term_hash, count(*) AS n, term NOT IN (SELECT term FROM baseline) AS unseen
    FROM lemmas JOIN {{term_hashes}} USING (term)
    GROUP BY day, term, term_hash
), days AS (
    SELECT day, any_value(n_comments) AS n_comments, coalesce(sum(n), 0)::BIGINT AS n_tokens,
           coalesce(sum(n) FILTER (unseen), 0)::BIGINT AS n_unseen,
           first(term ORDER BY n DESC, term) FILTER (unseen) AS top_unseen
    FROM (SELECT day, count(*) AS n_comments FROM texts GROUP BY day) LEFT JOIN terms USING (day)
    GROUP BY day
), shares AS (
    SELECT day, coalesce(own.n, 0) / nullif(n_tokens, 0) AS p,
           coalesce(known.n, 0) / nullif((SELECT count(*) FROM baseline), 0) AS q
    FROM (SELECT day, n_tokens, unnest(range(1000)) AS bucket FROM days)
    LEFT JOIN (
        SELECT day, (term_hash % 1000 + 1000) % 1000 AS bucket, sum(n) AS n FROM terms GROUP BY ALL
    ) AS own USING (day, bucket)
    LEFT JOIN (
        SELECT (term_hash % 1000 + 1000) % 1000 AS bucket, count(*) AS n FROM baseline GROUP BY ALL
    ) AS known USING (bucket)
), divergences AS (
    SELECT day,
           sum(IF(p = 0, 0, p * log2(2 * p / (p + q))) + IF(q = 0, 0, q * log2(2 * q / (p + q)))) / 2
               AS divergence
    FROM shares
    GROUP BY day
)
SELECT day AS received_date, * EXCLUDE (day) FROM days JOIN divergences USING (day)
