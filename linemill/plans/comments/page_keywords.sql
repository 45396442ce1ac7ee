WITH records AS {{comment_records_load}}, lemmas AS {{comment_lemmas}}, weights AS (
    SELECT term, ln(((SELECT count(*) FROM records) + 1) / (count(DISTINCT line_id) + 1)) AS idf
    FROM lemmas
    GROUP BY term
), scores AS (
    SELECT page_id, term, count(*) AS n, count(*) * idf AS score
    FROM lemmas
    JOIN records USING (line_id)
    JOIN weights USING (term)
    WHERE page_id IS NOT NULL
    GROUP BY page_id, term, idf
)
SELECT page_id, (row_number() OVER best_first)::INTEGER AS position, term, n, score
FROM scores
WINDOW best_first AS (PARTITION BY page_id ORDER BY round(score, 6) DESC, term)
QUALIFY position <= 5
