SELECT count(*) AS n_records FROM person_profiles
