SELECT line_id, v[1] AS name, v[2] AS gender, v[3] AS deptid, v[4] AS age, v[5] AS salary
FROM (
    SELECT line_id, json_extract_string(line, ['name', 'gender', 'deptid', 'age', 'salary']) AS v
    FROM {{checked_staff_lines}}
    WHERE is_record
)
