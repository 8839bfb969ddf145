WITH covered AS (
    SELECT *, least(toDate, DATE '2023-12-31') AS last_day FROM job_entries
    WHERE fromDate <= least(toDate, DATE '2023-12-31')
), months AS (
    SELECT *, unnest(generate_series(date_trunc('month', fromDate), last_day, INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM covered WHERE id IS NOT NULL AND location IS NOT NULL
)
SELECT location, month_start, count(DISTINCT id) AS n_people, count(*) AS n_jobs,
       sum(salary)::DECIMAL(38, 0) AS total_salary
FROM months WHERE month_start >= fromDate GROUP BY location, month_start
