WITH RECURSIVE belongs AS (
    SELECT title, occupation_id FROM title_labels JOIN occupations USING (occupation_id)
    UNION
    SELECT title, parent_id FROM belongs JOIN occupations USING (occupation_id)
)
SELECT o.occupation_id, occupation_name, count(j.title) AS n_jobs, count(DISTINCT id) AS n_people,
       avg(salary) AS avg_salary
FROM occupations o
LEFT JOIN belongs b ON b.occupation_id = o.occupation_id
LEFT JOIN job_entries j ON j.title = b.title
GROUP BY o.occupation_id, occupation_name
