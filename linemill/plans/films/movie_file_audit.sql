WITH delivered AS (
    SELECT 'title_lines' AS source, *,
           ['tconst', 'titletype', 'primarytitle', 'originaltitle', 'isadult',
            'startyear', 'endyear', 'runtimeminutes', 'genres'] AS header
    FROM title_lines
    UNION ALL
    SELECT 'crew_lines', *, ['tconst', 'directors', 'writers'] FROM crew_lines
    UNION ALL
    SELECT 'rating_lines', *, ['tconst', 'averagerating', 'numvotes'] FROM rating_lines
), lines AS (
    SELECT *, string_split(line, chr(9)) AS f, line_no <> 1 AS is_row,
           f[1] NOT IN ('', '\N') AS has_key,
           f[1] IN (SELECT tconst FROM {{title_table_load}} WHERE tconst IS NOT NULL) AS is_title
    FROM delivered
)
SELECT source, file_name,
       bool_or(NOT is_row AND lower(line) = array_to_string(header, chr(9))) AS header_ok,
       count(*) FILTER (is_row) AS n_rows,
       count(*) FILTER (is_row AND len(f) <> len(header)) AS n_ragged,
       count(*) FILTER (is_row AND NOT has_key) AS n_no_key,
       count(DISTINCT f[1]) FILTER (is_row AND has_key) AS n_keys,
       count(*) FILTER (is_row AND has_key AND NOT is_title) AS n_orphans
FROM lines
GROUP BY source, file_name
