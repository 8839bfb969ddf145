WITH documents AS (
    SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS document FROM profile_lines
), parts AS (
    SELECT *, json_extract(document, '$.profile.jobHistory[*]') AS jobs,
           coalesce(json_type(document, '$.profile.jobHistory'), 'NULL') AS history_type,
           [coalesce(json_type(document, path), 'NULL')
            FOR path IN ['$.id', '$.profile.firstName', '$.profile.lastName']] AS identity_types
    FROM documents
), fields AS (
    SELECT *, flatten([json_extract(job, ['$.title', '$.location']) FOR job IN jobs]) AS texts,
           [json_extract(job, '$.salary')::VARCHAR FOR job IN jobs] AS salaries,
           flatten([json_extract(job, ['$.fromDate', '$.toDate']) FOR job IN jobs]) AS dates
    FROM parts
)
SELECT line_id, file_name, CASE
    WHEN NOT regexp_matches(line, '\S') THEN 'blank'
    WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
    WHEN 'NULL' IN identity_types OR history_type = 'NULL'
        OR len([1 FOR job IN jobs IF coalesce(json_type(job), 'NULL') = 'NULL']) > 0
        THEN 'missing_field'
    WHEN identity_types <> ['VARCHAR', 'VARCHAR', 'VARCHAR'] OR history_type <> 'ARRAY'
        OR len([1 FOR job IN jobs IF json_type(job) <> 'OBJECT']) > 0
        OR len([1 FOR t IN texts IF json_type(t) NOT IN ('VARCHAR', 'NULL')]) > 0
        THEN 'wrong_type'
    WHEN len([1 FOR s IN salaries
              IF s <> 'null' AND try_cast(regexp_extract(s, '^-?\d+$') AS BIGINT) IS NULL]) > 0
        THEN 'bad_salary'
    WHEN len([1 FOR d IN dates IF json_type(d) <> 'NULL'
              AND try_cast(regexp_extract(d ->> '$', '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL]) > 0
        THEN 'bad_date'
    ELSE 'ok' END AS status
FROM fields
