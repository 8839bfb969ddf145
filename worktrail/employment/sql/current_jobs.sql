WITH latest AS (
    SELECT * FROM job_entries
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        fromDate DESC NULLS LAST, toDate DESC NULLS FIRST, salary DESC NULLS LAST,
        title NULLS FIRST, location NULLS FIRST, lastName NULLS FIRST, firstName NULLS FIRST) = 1
)
SELECT * FROM latest WHERE toDate IS NULL
