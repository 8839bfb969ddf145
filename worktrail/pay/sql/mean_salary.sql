SELECT avg(salary) AS avg_salary FROM job_entries
