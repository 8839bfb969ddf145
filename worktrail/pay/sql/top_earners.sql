SELECT * FROM job_entries
ORDER BY salary DESC NULLS LAST, lastName DESC NULLS LAST, fromDate DESC NULLS LAST, id NULLS FIRST,
         toDate DESC NULLS FIRST, title NULLS FIRST, location NULLS FIRST, firstName NULLS FIRST
LIMIT 10
