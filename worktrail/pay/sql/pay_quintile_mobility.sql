WITH pay AS (
    SELECT max(salary) FILTER (DATE '2014-06-30' BETWEEN fromDate AND last_day) AS earlier,
           max(salary) FILTER (DATE '2019-06-30' BETWEEN fromDate AND last_day) AS later
    FROM (SELECT *, coalesce(toDate, DATE '9999-12-31') AS last_day FROM job_entries)
    WHERE id IS NOT NULL AND salary > 0 GROUP BY id
), quintiles AS (
    SELECT 1 + 5 * (rank() OVER (ORDER BY earlier) - 1) // count(*) OVER () AS from_quintile,
           1 + 5 * (rank() OVER (ORDER BY later) - 1) // count(*) OVER () AS to_quintile
    FROM pay WHERE earlier IS NOT NULL AND later IS NOT NULL
)
SELECT from_quintile::INTEGER AS from_quintile, to_quintile::INTEGER AS to_quintile,
       count(*) AS n_people, count(*) / sum(count(*)) OVER (PARTITION BY from_quintile) AS share
FROM quintiles GROUP BY from_quintile, to_quintile
