WITH jobs AS (
    SELECT *, max(fromDate) OVER (PARTITION BY id) AS latest_start FROM job_entries
), counts AS (
    SELECT count(*) AS total,
           count(*) FILTER (id IS NULL) AS null_id,
           count(*) FILTER (firstName IS NULL OR lastName IS NULL) AS null_name,
           count(*) FILTER (title IS NULL) AS null_title,
           count(*) FILTER (location IS NULL) AS null_location,
           count(*) FILTER (salary IS NULL) AS null_salary,
           count(*) FILTER (fromDate IS NULL) AS null_start,
           count(*) FILTER (salary <= 0) AS nonpositive_salary,
           count(*) FILTER (toDate < fromDate) AS ends_before_start,
           count(*) FILTER (year(fromDate) > 2023 OR year(toDate) > 2023) AS future_date,
           count(*) FILTER (id IS NOT NULL AND toDate IS NULL AND fromDate < latest_start)
               AS older_job_open,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_entries)) AS repeated_row
    FROM jobs
)
SELECT rule, n_rows, n_rows / nullif(total, 0) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total)) INTO NAME rule VALUE n_rows)
