WITH counts AS (
    SELECT line_id, ((term_hash % 1000 + 1000) % 1000)::INTEGER AS bucket, count(*)::INTEGER AS tf
    FROM {{hashed_lemmas}}
    GROUP BY ALL
), records AS {{comment_records_load}}
SELECT *,
       tf * ln(((SELECT count(*) FROM records) + 1) / (count(*) OVER (PARTITION BY bucket) + 1))
           AS weight
FROM counts
