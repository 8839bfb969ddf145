WITH covered AS (
    SELECT *, least(toDate, DATE '2023-12-31') AS last_day FROM job_entries
    WHERE fromDate <= least(toDate, DATE '2023-12-31')
), lengths AS (
    SELECT title, last_day - fromDate + 1 AS days, count(*) AS n,
           count(*) FILTER (toDate <= DATE '2023-12-31') AS ended
    FROM covered WHERE title IS NOT NULL GROUP BY title, days
), risks AS (
    SELECT *, sum(n) OVER (PARTITION BY title ORDER BY days DESC) AS at_risk FROM lengths
)
SELECT title, horizon_days, sum(n)::BIGINT AS n_jobs,
       sum(if(days <= horizon_days, ended, 0))::BIGINT AS n_ended,
       product(if(days <= horizon_days, 1 - ended / at_risk, 1)) AS survival
FROM (SELECT *, unnest([365, 730, 1825]) AS horizon_days FROM risks)
GROUP BY title, horizon_days
