SELECT title, count(title) AS popularity
FROM job_entries WHERE year(fromDate) = 2019
GROUP BY title ORDER BY popularity DESC, title NULLS FIRST LIMIT 1
