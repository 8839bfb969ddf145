WITH jobs AS (
    SELECT DISTINCT id, title, location, salary, fromDate, toDate FROM job_entries
    WHERE id IS NOT NULL AND fromDate IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fromDate, toDate NULLS LAST,
        salary NULLS FIRST, title NULLS FIRST, location NULLS FIRST) AS position
    FROM jobs
)
SELECT a.id, a.position::INTEGER AS move_no, a.title AS from_title, b.title AS to_title,
       b.fromDate AS move_date,
       CASE WHEN a.salary > 0 AND b.salary > 0 THEN b.salary / a.salary END AS salary_ratio,
       (b.fromDate - a.toDate - 1)::INTEGER AS gap_days
FROM numbered a JOIN numbered b ON b.id = a.id AND b.position = a.position + 1
