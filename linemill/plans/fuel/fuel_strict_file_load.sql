WITH lines AS (
    SELECT *, NOT is_header AND (is_short OR bad_field IS NOT NULL) AS is_rejected
    FROM {{checked_fuel_lines}}
)
SELECT file_name,
       count(*) AS n_lines,
       count(*) FILTER (is_header) AS n_dropped,
       count(*) FILTER (is_rejected) AS n_rejected,
       min(line_no) FILTER (is_rejected) AS first_bad_line_no,
       n_rejected = 0 AS accepted,
       CASE WHEN accepted THEN n_lines - n_dropped ELSE 0 END AS n_loaded
FROM lines
GROUP BY file_name
