WITH counts AS (
    SELECT year(fromDate)::INTEGER AS year, title, count(*) AS popularity
    FROM job_entries WHERE title IS NOT NULL AND fromDate IS NOT NULL GROUP BY year, title
)
SELECT year,
       (row_number() OVER (PARTITION BY year ORDER BY popularity DESC, title))::INTEGER AS rank,
       title, popularity, popularity / sum(popularity) OVER (PARTITION BY year) AS share
FROM counts QUALIFY rank <= 3
