WITH jobs AS (
    SELECT id, firstName, lastName, job.title, job.location, job.salary, job.fromDate, job.toDate
    FROM (SELECT id, profile.firstName, profile.lastName, unnest(profile.jobHistory) AS job
          FROM person_profiles)
), latest AS (
    SELECT * FROM jobs
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        fromDate DESC NULLS LAST, toDate DESC NULLS FIRST, salary DESC NULLS LAST,
        title NULLS FIRST, location NULLS FIRST, lastName NULLS FIRST, firstName NULLS FIRST) = 1
), people AS (
    SELECT CASE
        WHEN NOT EXISTS (FROM jobs j WHERE j.id IS NOT DISTINCT FROM p.id) THEN 'no_jobs'
        WHEN EXISTS (FROM latest j WHERE j.id IS NOT DISTINCT FROM p.id AND toDate IS NULL)
            THEN 'working'
        WHEN EXISTS (FROM jobs j WHERE j.id IS NOT DISTINCT FROM p.id AND toDate IS NULL)
            THEN 'older_job_open'
        ELSE 'all_ended' END AS status
    FROM (SELECT DISTINCT id FROM person_profiles) p
)
SELECT s.status, count(people.status) AS n_people
FROM (VALUES ('no_jobs'), ('working'), ('older_job_open'), ('all_ended')) s(status)
LEFT JOIN people ON people.status = s.status
GROUP BY s.status
