WITH ranked AS (
    SELECT year(fromDate)::INTEGER AS year, salary::HUGEINT AS salary,
           row_number() OVER (PARTITION BY year(fromDate) ORDER BY salary) AS position,
           count(*) OVER (PARTITION BY year(fromDate)) AS n
    FROM job_entries WHERE fromDate IS NOT NULL AND salary > 0
)
SELECT year, n AS n_salaries, sum((2 * position - n - 1) * salary) / (n * sum(salary)) AS gini,
       sum(salary) FILTER (position > n - ceil(n / 10)) / sum(salary) AS top_tenth_share
FROM ranked GROUP BY year, n
