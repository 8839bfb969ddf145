SELECT id, count(*) AS n_records, count(DISTINCT row(profile)) AS n_versions,
       count(DISTINCT row(profile.firstName, profile.lastName)) AS n_names
FROM person_profiles WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
