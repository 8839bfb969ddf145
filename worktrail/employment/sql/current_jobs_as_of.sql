WITH begun AS (
    SELECT *, toDate IS NULL OR toDate >= DATE '2019-06-30' AS running
    FROM job_entries WHERE fromDate <= DATE '2019-06-30'
)
SELECT * EXCLUDE (running) FROM begun
QUALIFY running AND row_number() OVER (PARTITION BY id ORDER BY
    fromDate DESC, running DESC, salary DESC NULLS LAST, title NULLS FIRST, location NULLS FIRST,
    lastName NULLS FIRST, firstName NULLS FIRST, toDate DESC NULLS FIRST) = 1
