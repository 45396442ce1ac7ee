SELECT gender, count(*) AS n FROM {{employee_json_load}} GROUP BY gender
