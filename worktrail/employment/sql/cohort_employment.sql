WITH covered AS (
    SELECT *, least(toDate, DATE '2023-12-31') AS last_day FROM job_entries
    WHERE fromDate <= least(toDate, DATE '2023-12-31')
), worked AS (
    SELECT DISTINCT id, unnest(generate_series(year(fromDate), year(last_day))) AS year,
           1 AS employed
    FROM covered WHERE id IS NOT NULL
), person_years AS (
    SELECT id, cohort_year, unnest(generate_series(cohort_year, 2023)) AS year
    FROM (SELECT id, min(year) AS cohort_year FROM worked GROUP BY id)
)
SELECT cohort_year::INTEGER AS cohort_year, year::INTEGER AS year, count(*) AS cohort_size,
       count(employed) AS n_employed, count(employed) / count(*) AS share
FROM person_years LEFT JOIN worked USING (id, year) GROUP BY cohort_year, year
