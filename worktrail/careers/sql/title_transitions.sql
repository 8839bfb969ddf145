WITH stations AS (
    SELECT DISTINCT id, fromDate, title FROM job_entries
    WHERE id IS NOT NULL AND fromDate IS NOT NULL AND title IS NOT NULL
), moves AS (
    SELECT id, fromDate, lag(title) OVER (PARTITION BY id ORDER BY fromDate, title) AS origin,
           title AS destination
    FROM stations QUALIFY origin IS NOT NULL
)
SELECT origin AS from_title, destination AS to_title, count(*) AS n_moves,
       count(DISTINCT id) AS n_people, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
FROM moves GROUP BY origin, destination
