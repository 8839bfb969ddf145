WITH paid AS (
    SELECT title, year(fromDate)::INTEGER AS year, salary FROM job_entries WHERE salary > 0
)
SELECT y.title, y.year, count(*) FILTER (p.year = y.year) AS n_salaries,
       avg(salary) FILTER (p.year = y.year) AS avg_salary,
       avg_salary / avg(salary) FILTER (p.year = y.year - 1) AS ratio_to_prior,
       avg(salary) AS avg_salary_3y
FROM (SELECT DISTINCT title, year FROM paid) y
JOIN paid p ON p.title = y.title AND p.year BETWEEN y.year - 2 AND y.year
GROUP BY y.title, y.year
