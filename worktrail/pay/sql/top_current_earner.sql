WITH jobs AS (
    SELECT id, firstName, lastName, job.title, job.location, job.salary, job.fromDate, job.toDate
    FROM (SELECT id, profile.firstName, profile.lastName, unnest(profile.jobHistory) AS job
          FROM person_profiles)
), latest AS (
    SELECT * FROM jobs
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        fromDate DESC NULLS LAST, toDate DESC NULLS FIRST, salary DESC NULLS LAST,
        title NULLS FIRST, location NULLS FIRST, lastName NULLS FIRST, firstName NULLS FIRST) = 1
)
SELECT * FROM latest WHERE toDate IS NULL
ORDER BY salary DESC NULLS LAST, lastName DESC NULLS LAST, fromDate DESC NULLS LAST, id NULLS FIRST
LIMIT 1
