SELECT typed.*, exported_at
FROM {{title_table_load}} AS typed
JOIN title_lines USING (line_id)
WHERE tconst <> ''
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY exported_at DESC, line_id DESC) = 1
