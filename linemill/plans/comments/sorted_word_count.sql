WITH words AS (
    SELECT unnest(regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x{85}\p{Z}]+')) AS word
    FROM (SELECT DISTINCT comment_id, text FROM comment_feed)
)
SELECT word, count(*) AS n, row_number() OVER (ORDER BY word) AS position
FROM words
GROUP BY word
