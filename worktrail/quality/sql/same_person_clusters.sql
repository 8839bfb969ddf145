WITH RECURSIVE entries AS (
    SELECT DISTINCT id, firstName, lastName, title, location, fromDate FROM job_entries
    WHERE id <> '00000000-0000-0000-0000-000000000000'
), links AS (
    SELECT DISTINCT a.id AS one, b.id AS other
    FROM entries a JOIN entries b USING (firstName, lastName, title, location, fromDate)
), connected(id, member) AS (
    SELECT id, id FROM entries
    UNION
    SELECT id, other FROM connected JOIN links ON one = member
)
SELECT id, min(member) AS person_id, count(*) AS n_ids FROM connected GROUP BY id
