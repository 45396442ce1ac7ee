SELECT *
FROM {{employee_json_load}}
WHERE TRY_CAST(regexp_extract(age, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) = 40
