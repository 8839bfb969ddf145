SELECT title, count(title) AS popularity
FROM job_entries
GROUP BY title ORDER BY popularity DESC, title NULLS FIRST LIMIT 30
