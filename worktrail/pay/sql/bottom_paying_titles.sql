SELECT title, avg(salary) AS avg_salary FROM job_entries GROUP BY title
ORDER BY avg_salary NULLS FIRST, title NULLS FIRST LIMIT 5
