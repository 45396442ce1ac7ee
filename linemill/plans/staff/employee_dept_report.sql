SELECT deptid, avg(salary) AS avg_salary, max(age) AS max_age
FROM {{staff_numbers}}
WHERE age > 30 AND deptid IN (SELECT id FROM depts)
GROUP BY deptid
