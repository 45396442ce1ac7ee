WITH counts AS (
    SELECT 'titles' AS table_name, to_json(t) AS filled
    FROM (SELECT count(COLUMNS(*)) FROM {{title_table_load}}) AS t
    UNION ALL
    SELECT 'crew', to_json(t) FROM (SELECT count(COLUMNS(*)) FROM {{crew_table_load}}) AS t
    UNION ALL
    SELECT 'ratings', to_json(t) FROM (SELECT count(COLUMNS(*)) FROM {{rating_table_load}}) AS t
), names AS (
    SELECT *, json_keys(filled)[2:] AS all_names, unnest(json_keys(filled)[2:]) AS column_name
    FROM counts
)
SELECT table_name, column_name,
       list_position(all_names, column_name) AS position,
       CASE WHEN column_name IN ('isadult', 'startyear', 'runtimeminutes', 'numvotes') THEN 'int'
            WHEN column_name = 'averagerating' THEN 'float'
            ELSE 'string' END AS data_type,
       (filled ->> 'line_id')::BIGINT AS n_rows,
       n_rows - (filled ->> column_name)::BIGINT AS n_null
FROM names
