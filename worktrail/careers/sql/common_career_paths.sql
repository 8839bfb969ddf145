WITH stations AS (
    SELECT DISTINCT id, fromDate, title FROM job_entries
    WHERE id IS NOT NULL AND fromDate IS NOT NULL AND title IS NOT NULL
), stages AS (
    SELECT * FROM stations
    QUALIFY title IS DISTINCT FROM lag(title) OVER (PARTITION BY id ORDER BY fromDate, title)
), paths AS (
    SELECT DISTINCT id, title AS title_1, lead(title) OVER in_time AS title_2,
           lead(title, 2) OVER in_time AS title_3
    FROM stages WINDOW in_time AS (PARTITION BY id ORDER BY fromDate, title)
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, title_1, title_2, title_3))::INTEGER AS rank,
       title_1, title_2, title_3, count(*) AS n_people
FROM paths WHERE title_3 IS NOT NULL GROUP BY title_1, title_2, title_3 QUALIFY rank <= 100
