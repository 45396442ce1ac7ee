SELECT deptid, avg(salary) AS avg_salary, max(age) AS max_age
FROM {{staff_numbers}}
GROUP BY deptid
