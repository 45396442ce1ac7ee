WITH members AS (
    SELECT file_name, unnest(json_keys(line)) AS field, unnest(json_type(line, '$.*')) AS kind
    FROM {{checked_staff_lines}}
    WHERE is_record
)
SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS n_records,
       count(DISTINCT file_name) AS n_files
FROM members
GROUP BY 1, 2
