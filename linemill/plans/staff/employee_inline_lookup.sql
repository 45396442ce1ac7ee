SELECT line_id, name AS employee_name, deptid, dept_name
FROM {{employee_json_load}}
JOIN (VALUES ('100', 'Sales'), ('200', 'Engineering')) AS listed(deptid, dept_name) USING (deptid)
