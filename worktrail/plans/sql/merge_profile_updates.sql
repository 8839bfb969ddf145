WITH winners AS (
    SELECT * FROM profile_updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, update_id DESC) = 1
), merged AS (
    SELECT id, profile FROM person_profiles ANTI JOIN winners USING (id)
    UNION ALL
    SELECT id, profile FROM winners WHERE NOT deleted
)
SELECT id, firstName, lastName, n_jobs, CASE WHEN n_jobs > 0 THEN position::INTEGER END AS job_no,
       job.title, job.location, job.salary, job.fromDate, job.toDate
FROM (SELECT *, history[position] AS job
      FROM (SELECT id, profile.firstName, profile.lastName, profile.jobHistory AS history,
                   len(profile.jobHistory)::INTEGER AS n_jobs,
                   unnest(generate_series(1, greatest(len(profile.jobHistory), 1))) AS position
            FROM merged))
