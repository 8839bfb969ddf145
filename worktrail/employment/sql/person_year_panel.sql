WITH jobs AS (
    SELECT DISTINCT id, title, location, salary, fromDate, toDate,
           least(toDate, DATE '2023-12-31') AS last_day
    FROM job_entries WHERE id IS NOT NULL AND fromDate <= last_day
), years AS (
    SELECT id, unnest(generate_series(year(min(fromDate)), 2023))::INTEGER AS year
    FROM jobs GROUP BY id
), parts AS (
    SELECT jobs.*, year, greatest(fromDate, make_date(year, 1, 1)) AS opens,
           least(last_day, make_date(year, 12, 31)) AS closes, closes - opens + 1 AS days
    FROM years JOIN jobs ON jobs.id = years.id AND year BETWEEN year(fromDate) AND year(last_day)
), worked AS (
    SELECT id, year, count(*) AS n_jobs,
           len(list_distinct(flatten(list(generate_series(dayofyear(opens), dayofyear(closes))))))
               AS days,
           sum(salary * (days / dayofyear(make_date(year, 12, 31)))) FILTER (salary > 0) AS earnings,
           first({title: title, location: location}
                 ORDER BY days DESC, fromDate DESC, title NULLS FIRST, location NULLS FIRST) AS job
    FROM parts GROUP BY id, year
)
SELECT id, year, coalesce(n_jobs, 0) AS n_jobs, coalesce(days, 0)::INTEGER AS days_worked,
       (sum(days) OVER (PARTITION BY id ORDER BY year) - days_worked)::INTEGER AS experience_days,
       if(days IS NULL, 0, earnings) AS earnings, job.title AS main_title,
       job.location AS main_location
FROM years LEFT JOIN worked USING (id, year)
