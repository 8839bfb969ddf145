WITH covered AS (
    SELECT *, least(toDate, DATE '2023-12-31') AS last_day FROM job_entries
    WHERE fromDate <= least(toDate, DATE '2023-12-31')
), jobs AS (
    SELECT DISTINCT id, title, location, salary, fromDate, toDate, last_day FROM covered
), stretches AS (
    SELECT id, day, lead(day) OVER (PARTITION BY id ORDER BY day) - day AS days
    FROM (SELECT id, fromDate AS day FROM jobs UNION SELECT id, last_day + 1 FROM jobs)
), busy AS (
    SELECT s.id, day, days, count(*) AS n_jobs
    FROM stretches s JOIN jobs j ON j.id = s.id AND day BETWEEN fromDate AND last_day
    GROUP BY s.id, day, days HAVING count(*) > 1
)
SELECT id, sum(days)::INTEGER AS overlap_days, max(n_jobs) AS peak_jobs,
       first(day ORDER BY n_jobs DESC, day) AS peak_date
FROM busy GROUP BY id
