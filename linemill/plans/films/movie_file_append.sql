WITH lines AS (
    SELECT 1 AS table_no, * FROM title_lines
    UNION ALL SELECT 2, * FROM crew_lines
    UNION ALL SELECT 3, * FROM rating_lines
), tables AS (
    SELECT table_no, table_name, max((landed_at - exported_at, file_name))[2] AS new_file
    FROM (VALUES (1, 'titles'), (2, 'crew'), (3, 'ratings')) AS names(table_no, table_name)
    LEFT JOIN lines USING (table_no)
    GROUP BY ALL
), typed AS (
    SELECT 1 AS table_no, line_id, tconst, to_json(t) AS cells FROM {{title_table_load}} AS t
    UNION ALL SELECT 2, line_id, tconst, to_json(t) FROM {{crew_table_load}} AS t
    UNION ALL SELECT 3, line_id, tconst, to_json(t) FROM {{rating_table_load}} AS t
), stored AS (
    SELECT table_no, tconst, IF(file_name = new_file, table_no, 0) AS loaded_in,
           len(list_filter(cells ->> '$.*', lambda cell: cell IS NULL)) AS n_null
    FROM typed JOIN lines USING (table_no, line_id) JOIN tables USING (table_no)
)
SELECT loads.table_no AS load_no, tables.table_name, loads.new_file AS file_name,
       count(*) FILTER (loaded_in = loads.table_no) AS n_added, count(loaded_in) AS n_rows,
       count(DISTINCT tconst) AS n_keys, coalesce(sum(n_null), 0)::BIGINT AS n_null
FROM tables AS loads
JOIN tables ON true
LEFT JOIN stored ON stored.table_no = tables.table_no AND loaded_in <= loads.table_no
GROUP BY ALL
