SELECT line_id, deptid, salary,
       rank() OVER (PARTITION BY deptid ORDER BY salary DESC) AS salary_rank,
       count(*) OVER (PARTITION BY deptid) AS dept_size,
       avg(salary) OVER (PARTITION BY deptid) AS dept_avg_salary
FROM {{staff_numbers}}
WHERE deptid IS NOT NULL AND salary IS NOT NULL
