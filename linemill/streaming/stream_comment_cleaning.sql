WITH texts AS (SELECT DISTINCT comment_id AS id, page_id, posted_at, text FROM comment_feed)
SELECT id AS comment_id, page_id, posted_at, clean_text, n_tokens
FROM texts
JOIN {{clean_texts}} USING (id)
