WITH edits AS (
    SELECT * FROM profile_updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY update_id DESC) = 1
), turning_points AS (
    SELECT * FROM edits
    WINDOW in_time AS (PARTITION BY id ORDER BY updated_at)
    QUALIFY deleted OR lag(deleted, 1, true) OVER in_time
        OR profile IS DISTINCT FROM lag(profile) OVER in_time
), periods AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to
    FROM turning_points
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY updated_at))::INTEGER AS version, update_id,
       updated_at AS valid_from, valid_to, profile.lastName,
       len(profile.jobHistory)::INTEGER AS n_jobs
FROM periods WHERE NOT deleted
