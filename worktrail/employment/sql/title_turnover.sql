WITH covered AS (
    SELECT *, least(toDate, DATE '2023-12-31') AS last_day FROM job_entries
    WHERE fromDate <= least(toDate, DATE '2023-12-31')
), years AS (
    SELECT *, unnest(generate_series(year(fromDate), year(last_day)))::INTEGER AS year
    FROM covered WHERE title IS NOT NULL
)
SELECT title, year, count(*) FILTER (year(fromDate) < year) AS n_carried,
       count(*) FILTER (year(fromDate) = year) AS n_starts,
       count(*) FILTER (year(toDate) = year) AS n_exits, n_exits / count(*) AS turnover
FROM years GROUP BY title, year
