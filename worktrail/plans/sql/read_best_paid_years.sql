WITH jobs AS (
    SELECT id, firstName, lastName, job.title, job.location, job.salary, job.fromDate, job.toDate
    FROM (SELECT id, profile.firstName, profile.lastName, unnest(profile.jobHistory) AS job
          FROM person_profiles)
), best AS (
    SELECT *, year(fromDate)::INTEGER AS year FROM jobs
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        salary DESC NULLS LAST, fromDate DESC NULLS LAST, toDate DESC NULLS FIRST,
        title NULLS FIRST, location NULLS FIRST, lastName NULLS FIRST, firstName NULLS FIRST) = 1
)
SELECT year, count(*) AS n_people, avg(salary) AS avg_salary, max(salary) AS max_salary
FROM best WHERE year BETWEEN 2015 AND 2019 GROUP BY year
