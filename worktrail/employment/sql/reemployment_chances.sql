WITH covered AS (
    SELECT id, fromDate, least(toDate, DATE '2023-12-31') AS last_day FROM job_entries
    WHERE id IS NOT NULL AND fromDate <= least(toDate, DATE '2023-12-31')
), exits AS (
    SELECT DISTINCT id, last_day FROM covered a
    WHERE last_day < DATE '2023-12-31' AND NOT EXISTS (
        FROM covered b WHERE b.id = a.id AND a.last_day + 1 BETWEEN b.fromDate AND b.last_day)
), lengths AS (
    SELECT year(e.last_day + 1)::INTEGER AS year,
           coalesce(c.fromDate - 1, DATE '2023-12-31') - e.last_day AS days,
           count(*) AS n, count(c.fromDate) AS ended
    FROM exits e ASOF LEFT JOIN covered c ON c.id = e.id AND e.last_day < c.fromDate
    GROUP BY year, days
), risks AS (
    SELECT *, sum(n) OVER (PARTITION BY year ORDER BY days DESC) AS at_risk FROM lengths
)
SELECT year, horizon_days, sum(n)::BIGINT AS n_breaks,
       sum(if(days <= horizon_days, ended, 0))::BIGINT AS n_returned,
       1 - product(if(days <= horizon_days, 1 - ended / at_risk, 1)) AS return_chance
FROM (SELECT *, unnest([30, 90, 365]) AS horizon_days FROM risks)
GROUP BY year, horizon_days
