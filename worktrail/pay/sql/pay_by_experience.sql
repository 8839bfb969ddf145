WITH dated AS (
    SELECT *, min(fromDate) OVER (PARTITION BY id) AS entry
    FROM job_entries WHERE id IS NOT NULL AND fromDate IS NOT NULL
)
SELECT (year(entry) // 10 * 10)::INTEGER AS entry_decade,
       ((fromDate - entry) // 365)::INTEGER AS experience_years,
       count(*) AS n_jobs, count(DISTINCT id) AS n_people, median(salary) AS median_salary
FROM dated WHERE salary > 0 GROUP BY entry_decade, experience_years
