WITH covered AS (
    SELECT *, least(toDate, DATE '2023-12-31') AS last_day FROM job_entries
    WHERE fromDate <= least(toDate, DATE '2023-12-31')
), starts AS (
    SELECT DISTINCT id, fromDate AS spell_start FROM covered a
    WHERE id IS NOT NULL AND NOT EXISTS (
        FROM covered b WHERE b.id = a.id AND a.fromDate - 1 BETWEEN b.fromDate AND b.last_day)
), spells AS (
    SELECT c.id, spell_start, max(last_day) AS spell_end, count(*) AS n_jobs
    FROM covered c ASOF JOIN starts s ON c.id = s.id AND c.fromDate >= s.spell_start
    GROUP BY c.id, spell_start
)
SELECT id, (row_number() OVER in_time)::INTEGER AS spell_no, spell_start, spell_end, n_jobs,
       (spell_start - lag(spell_end) OVER in_time - 1)::INTEGER AS gap_days
FROM spells WINDOW in_time AS (PARTITION BY id ORDER BY spell_start)
