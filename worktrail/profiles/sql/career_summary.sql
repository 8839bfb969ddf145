WITH jobs AS (
    SELECT id, firstName, lastName, job.title, job.location, job.salary, job.fromDate, job.toDate
    FROM (SELECT id, profile.firstName, profile.lastName, unnest(profile.jobHistory) AS job
          FROM person_profiles)
), timed AS (
    SELECT *, 1 AS is_job, least(toDate, DATE '2023-12-31') - fromDate + 1 AS days FROM jobs
)
SELECT id, count(is_job) AS n_jobs, count(DISTINCT title) AS n_titles,
       count(DISTINCT location) AS n_locations, min(fromDate) AS first_start,
       max(fromDate) AS latest_start, avg(salary) AS avg_salary, max(salary) AS max_salary,
       sum(salary::HUGEINT * days) FILTER (days > 0)
           / sum(days) FILTER (days > 0 AND salary IS NOT NULL) AS day_weighted_salary
FROM (SELECT DISTINCT id FROM person_profiles WHERE id IS NOT NULL) LEFT JOIN timed USING (id)
GROUP BY id
