WITH flags AS {{comment_labels}}, totals AS (
    SELECT label, count(*) AS n, avg(flag) AS label_rate FROM flags GROUP BY label
), pairs AS (
    SELECT label, term, count(*) AS n_records, sum(flag)::BIGINT AS n_positive
    FROM (SELECT DISTINCT line_id, term FROM {{comment_lemmas}})
    JOIN flags USING (line_id)
    GROUP BY label, term
), correlations AS (
    SELECT pairs.*, n_records / n AS term_rate,
           (n_positive / n - term_rate * label_rate)
               / sqrt(term_rate * (1 - term_rate) * label_rate * (1 - label_rate)) AS correlation
    FROM pairs
    JOIN totals USING (label)
    WHERE n_records < n AND label_rate NOT IN (0, 1)
)
SELECT label, (row_number() OVER best_first)::INTEGER AS position,
       term, n_records, n_positive, correlation
FROM correlations
WINDOW best_first AS (PARTITION BY label ORDER BY round(correlation, 9) DESC, term)
QUALIFY position <= 25
