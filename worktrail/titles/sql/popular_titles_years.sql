SELECT title, count(title) AS popularity
FROM job_entries WHERE year(fromDate) IN (2013, 2016, 2020, 2021)
GROUP BY title ORDER BY popularity DESC, title NULLS FIRST LIMIT 5
