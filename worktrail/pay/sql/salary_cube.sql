SELECT grouping(title, location, year)::INTEGER AS rolled_up, title, location, year,
       count(*) AS n_jobs, count(DISTINCT id) AS n_people, avg(salary) AS avg_salary
FROM (SELECT *, year(fromDate)::INTEGER AS year FROM job_entries)
GROUP BY CUBE (title, location, year) HAVING count(*) > 0
