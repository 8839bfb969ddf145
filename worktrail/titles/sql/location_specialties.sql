WITH counts AS (
    SELECT location, title, count(*) AS n_jobs FROM job_entries
    WHERE location IS NOT NULL AND title IS NOT NULL GROUP BY location, title
), shares AS (
    SELECT *, n_jobs / sum(n_jobs) OVER (PARTITION BY title) AS of_title,
           sum(n_jobs) OVER (PARTITION BY location) / sum(n_jobs) OVER () AS of_all
    FROM counts
)
SELECT location,
       (row_number() OVER (PARTITION BY location ORDER BY of_title DESC, title))::INTEGER AS rank,
       title, n_jobs, of_title / of_all AS concentration
FROM shares WHERE n_jobs >= 10 QUALIFY rank <= 3
