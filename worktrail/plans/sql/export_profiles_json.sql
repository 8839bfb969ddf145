SELECT id, firstName, lastName,
       (row_number() OVER (PARTITION BY id, firstName, lastName ORDER BY fromDate DESC NULLS LAST,
           title NULLS FIRST, location NULLS FIRST, salary NULLS FIRST, toDate NULLS FIRST
       ))::INTEGER AS job_no,
       title, location, salary, fromDate, toDate
FROM job_entries
