WITH centred AS (
    SELECT id, title, salary, fromDate, median_salary
    FROM job_entries
    JOIN (SELECT title, median(salary) AS median_salary FROM job_entries
          GROUP BY title HAVING count(salary) >= 10) USING (title)
), spreads AS (
    SELECT title, median(abs(salary - median_salary)) AS median_deviation FROM centred GROUP BY title
)
SELECT centred.*, median_deviation FROM centred JOIN spreads USING (title)
WHERE median_deviation > 0 AND abs(salary - median_salary) > 5 * median_deviation
