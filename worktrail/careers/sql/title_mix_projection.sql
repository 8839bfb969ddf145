WITH RECURSIVE stations AS (
    SELECT DISTINCT id, fromDate, title FROM job_entries
    WHERE id IS NOT NULL AND fromDate IS NOT NULL AND title IS NOT NULL
), moves AS (
    SELECT id, fromDate, lag(title) OVER (PARTITION BY id ORDER BY fromDate, title) AS origin,
           title AS destination
    FROM stations QUALIFY origin IS NOT NULL
), shares AS (
    SELECT origin, destination, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
    FROM moves GROUP BY origin, destination
), last_titles AS (
    SELECT title FROM stations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fromDate DESC, title DESC) = 1
), mix(step, title, expected_people) AS (
    SELECT 0, title, count(*)::DOUBLE FROM last_titles GROUP BY title
    UNION ALL
    SELECT step + 1, coalesce(destination, title), sum(expected_people * coalesce(share, 1))
    FROM mix LEFT JOIN shares ON origin = title WHERE step < 5 GROUP BY 1, 2
)
SELECT * FROM mix
