SELECT typed.*, exported_at
FROM {{rating_table_load}} AS typed
JOIN rating_lines USING (line_id)
WHERE tconst <> '' AND averagerating IS NOT NULL AND numvotes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY exported_at DESC, line_id DESC) = 1
