WITH erased AS (
    SELECT id FROM profile_updates WHERE id IS NOT NULL
    GROUP BY id HAVING last(deleted ORDER BY updated_at, update_id)
), sources AS (
    SELECT id, 1 AS profiles, coalesce(len(profile.jobHistory), 0) AS jobs, 0 AS updates
    FROM person_profiles
    UNION ALL SELECT id, 0, 0, 1 FROM profile_updates
)
SELECT id, sum(profiles)::BIGINT AS n_profiles, sum(jobs)::BIGINT AS n_jobs,
       (n_jobs > 0)::BIGINT AS n_best_paid, sum(updates)::BIGINT AS n_updates
FROM sources ANTI JOIN erased USING (id) GROUP BY id
