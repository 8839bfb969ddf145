WITH jobs AS (
    SELECT DISTINCT id, title, location, salary, fromDate, toDate FROM job_entries
    WHERE id IS NOT NULL AND fromDate IS NOT NULL
), moves AS (
    SELECT year(fromDate)::INTEGER AS year, salary, lag(salary) OVER career AS old_salary,
           title <> lag(title) OVER career AS new_title,
           location <> lag(location) OVER career AS new_location
    FROM jobs
    WINDOW career AS (PARTITION BY id ORDER BY fromDate, toDate NULLS LAST,
        salary NULLS FIRST, title NULLS FIRST, location NULLS FIRST)
)
SELECT year, new_title, new_location, count(*) AS n_moves,
       median(salary / old_salary) AS median_ratio,
       avg((salary > old_salary)::INTEGER) AS raise_share
FROM moves
WHERE salary > 0 AND old_salary > 0 AND new_title IS NOT NULL AND new_location IS NOT NULL
GROUP BY year, new_title, new_location
