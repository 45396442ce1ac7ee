SELECT page_id,
       date_trunc('hour', posted_at) AS hour_start,
       count(*) AS n_comments,
       sum(len(regexp_extract_all(coalesce(text, ''), '[^\t-\r\x1c-\x1f\x{85}\p{Z}]+')))::BIGINT
           AS n_words
FROM (SELECT DISTINCT * FROM comment_feed)
WHERE received_at <= posted_at + INTERVAL 1 HOUR
GROUP BY 1, 2
