WITH stations AS (
    SELECT DISTINCT id, fromDate, location FROM job_entries
    WHERE id IS NOT NULL AND fromDate IS NOT NULL AND location IS NOT NULL
), moves AS (
    SELECT id, fromDate, lag(location) OVER (PARTITION BY id ORDER BY fromDate, location) AS origin,
           location AS destination
    FROM stations QUALIFY origin IS NOT NULL
), ends AS (
    SELECT unnest([origin, destination]) AS location, unnest([-1, 1]) AS gain,
           year(fromDate)::INTEGER AS year
    FROM moves WHERE origin <> destination
)
SELECT location, year, count(*) FILTER (gain > 0) AS n_arrivals,
       count(*) FILTER (gain < 0) AS n_departures, sum(gain)::BIGINT AS net_gain
FROM ends GROUP BY location, year
