WITH prices AS (
    SELECT * FROM price_index WHERE isfinite(index_value) AND index_value > 0
)
SELECT id, salary * (SELECT arg_max(index_value, period_start) FROM prices) / index_value
           AS real_salary,
       title, salary, fromDate
FROM job_entries ASOF JOIN prices ON fromDate >= period_start
WHERE id IS NOT NULL AND salary IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY real_salary DESC, fromDate DESC, title NULLS FIRST) = 1
