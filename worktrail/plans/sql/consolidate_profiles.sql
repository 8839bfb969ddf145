WITH RECURSIVE records AS (
    SELECT id, profile.* FROM person_profiles WHERE id <> '00000000-0000-0000-0000-000000000000'
), entries AS (
    SELECT id, firstName, lastName, unnest(jobHistory, recursive := true) FROM records
), links AS (
    SELECT DISTINCT a.id, b.id AS other
    FROM entries a JOIN entries b USING (firstName, lastName, title, location, fromDate)
), reached AS (
    SELECT id, id AS other FROM records
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
), mapping AS (
    SELECT id, min(other) AS person_id FROM reached GROUP BY id
), people AS (
    SELECT person_id, firstName, lastName, count(DISTINCT id) OVER person AS n_ids,
           count(*) OVER person AS n_records
    FROM records JOIN mapping USING (id)
    WINDOW person AS (PARTITION BY person_id)
    QUALIFY 1 = row_number() OVER (
        person ORDER BY list_max([job.fromDate FOR job IN jobHistory]) DESC NULLS LAST,
        lastName NULLS LAST, firstName NULLS LAST)
), jobs AS (
    SELECT person_id, title, location, max(salary) AS salary, fromDate, max(toDate) AS toDate
    FROM entries JOIN mapping USING (id)
    WHERE title IS NOT NULL OR location IS NOT NULL OR salary IS NOT NULL
        OR fromDate IS NOT NULL OR toDate IS NOT NULL
    GROUP BY person_id, title, location, fromDate
)
SELECT * FROM people LEFT JOIN jobs USING (person_id)
