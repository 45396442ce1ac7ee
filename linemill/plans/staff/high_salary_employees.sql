SELECT *
FROM {{employee_json_load}}
WHERE TRY_CAST(regexp_extract(salary, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) > 4000
