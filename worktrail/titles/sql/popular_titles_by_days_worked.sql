WITH worked AS (
    SELECT title,
           least(toDate, DATE '2019-12-31') - greatest(fromDate, DATE '2019-01-01') + 1 AS days
    FROM job_entries WHERE title IS NOT NULL AND fromDate IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY sum(days) DESC, title))::INTEGER AS rank,
       title, count(*) AS n_jobs, sum(days)::BIGINT AS days_worked
FROM worked WHERE days > 0 GROUP BY title QUALIFY rank <= 10
