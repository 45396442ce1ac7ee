WITH lines AS (
    SELECT 'comment_lines' AS source, * FROM {{checked_comment_lines}}
    UNION ALL BY NAME
    SELECT 'fuel_lines' AS source, * FROM {{checked_fuel_lines}}
    UNION ALL BY NAME
    SELECT 'car_lines' AS source, * FROM {{checked_car_lines}}
    UNION ALL BY NAME
    SELECT 'employee_lines' AS source, * FROM {{checked_staff_lines}}
)
SELECT source, line_id, file_name, line_no, bad_field, f[bad_field + 1] AS bad_text,
       CASE WHEN is_header THEN 'header'
            WHEN line = '' THEN 'empty'
            WHEN NOT is_record THEN 'bad_json'
            WHEN is_short THEN 'too_few_fields'
            WHEN bad_field IS NOT NULL THEN 'bad_value'
            ELSE 'record' END AS verdict
FROM lines
