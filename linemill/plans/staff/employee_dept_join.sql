SELECT line_id, staff.name AS employee_name, gender, deptid, age, salary,
       depts.id, depts.name AS dept_name
FROM {{employee_json_load}} AS staff
JOIN depts ON deptid = depts.id
