WITH compared AS (
    SELECT location, salary / exp(avg(ln(salary)) OVER (PARTITION BY title, year(fromDate))) AS ratio
    FROM job_entries
    WHERE title IS NOT NULL AND location IS NOT NULL AND fromDate IS NOT NULL AND salary > 0
)
SELECT location, count(*) AS n_jobs, exp(avg(ln(ratio))) AS premium FROM compared GROUP BY location
