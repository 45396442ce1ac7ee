SELECT typed.*, exported_at
FROM {{crew_table_load}} AS typed
JOIN crew_lines USING (line_id)
WHERE tconst <> ''
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY exported_at DESC, line_id DESC) = 1
