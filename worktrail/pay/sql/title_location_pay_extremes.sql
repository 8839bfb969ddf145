WITH pairs AS (
    SELECT title, location, count(*) AS n_salaries, avg(salary) AS avg_salary
    FROM job_entries WHERE salary IS NOT NULL GROUP BY title, location
)
SELECT side,
       (row_number() OVER (PARTITION BY side ORDER BY if(side = 'top', -avg_salary, avg_salary),
                           title NULLS FIRST, location NULLS FIRST))::INTEGER AS rank,
       title, location, n_salaries, avg_salary
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM pairs)
QUALIFY rank <= 5
