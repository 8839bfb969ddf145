WITH covered AS (
    SELECT *, least(toDate, DATE '2023-12-31') AS last_day FROM job_entries
    WHERE fromDate <= least(toDate, DATE '2023-12-31')
), best AS (
    SELECT id, max(salary) AS salary FROM job_entries GROUP BY id
)
SELECT DISTINCT c.id, unnest(generate_series(year(fromDate), year(last_day)))::INTEGER AS year,
       c.salary
FROM covered c JOIN best b ON c.id IS NOT DISTINCT FROM b.id AND c.salary = b.salary
