SELECT line_id, deptid,
       TRY_CAST(regexp_extract(age, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS age,
       TRY_CAST(regexp_extract(salary, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS salary
FROM {{employee_json_load}}
