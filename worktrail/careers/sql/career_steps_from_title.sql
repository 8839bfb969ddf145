WITH RECURSIVE stations AS (
    SELECT DISTINCT id, fromDate, title FROM job_entries
    WHERE id IS NOT NULL AND fromDate IS NOT NULL AND title IS NOT NULL
), moves AS (
    SELECT id, fromDate, lag(title) OVER (PARTITION BY id ORDER BY fromDate, title) AS origin,
           title AS destination
    FROM stations QUALIFY origin IS NOT NULL
), reached(title, n_steps, via_title) USING KEY (title) AS (
    (SELECT title, 0, NULL::VARCHAR FROM job_entries WHERE title IS NOT NULL
     GROUP BY title ORDER BY count(*) DESC, title LIMIT 1)
    UNION ALL
    SELECT destination, n_steps + 1, min(origin)
    FROM reached JOIN moves ON origin = title
    WHERE destination NOT IN (SELECT title FROM recurring.reached)
    GROUP BY destination, n_steps
)
SELECT * FROM reached
