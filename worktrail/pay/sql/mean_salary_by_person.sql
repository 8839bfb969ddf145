SELECT id, firstName, lastName, avg(salary) AS avg_salary
FROM job_entries GROUP BY id, firstName, lastName
ORDER BY lastName DESC NULLS LAST, firstName NULLS FIRST, id NULLS FIRST LIMIT 10
