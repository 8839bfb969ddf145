WITH edits AS (
    SELECT *, lag(update_id) OVER (PARTITION BY id ORDER BY updated_at, update_id) AS previous_id
    FROM (SELECT DISTINCT * FROM profile_updates WHERE id IS NOT NULL)
), new_jobs AS (
    SELECT update_id, id, unnest(profile.jobHistory) AS job FROM edits WHERE NOT deleted
), old_jobs AS (
    SELECT e.update_id, e.id, n.job FROM edits e JOIN new_jobs n ON n.update_id = e.previous_id
    UNION ALL
    SELECT e.update_id, e.id, unnest(p.profile.jobHistory)
    FROM edits e JOIN person_profiles p ON p.id = e.id WHERE e.previous_id IS NULL
), changes AS (
    SELECT *, 'added' AS change FROM (FROM new_jobs EXCEPT FROM old_jobs)
    UNION ALL
    SELECT *, 'removed' FROM (FROM old_jobs EXCEPT FROM new_jobs)
)
SELECT update_id, id, change, job.title, job.location, job.salary, job.fromDate, job.toDate
FROM changes WHERE job IS NOT NULL
