WITH documents AS (
    SELECT file_name, CASE WHEN json_valid(line) THEN line::JSON END AS document FROM profile_lines
), objects AS (
    SELECT *, row_number() OVER () AS object_no FROM (
        SELECT file_name, 'record' AS level, document AS object FROM documents
        UNION ALL
        SELECT file_name, 'profile', json_extract(document, '$.profile') FROM documents
        UNION ALL
        SELECT file_name, 'job', unnest(json_extract(document, '$.profile.jobHistory[*]'))
        FROM documents
    ) WHERE json_type(object) = 'OBJECT'
), members AS (
    SELECT file_name, level, entry.key AS key_name, lower(arg_max(entry.type, entry.id)) AS type
    FROM objects, json_each(object) entry GROUP BY object_no, file_name, level, entry.key
)
SELECT level, key_name,
       CASE WHEN type IN ('bigint', 'ubigint', 'double') THEN 'number'
            WHEN type = 'varchar' THEN 'string' ELSE type END AS json_type,
       count(*) AS n_values, count(DISTINCT file_name) AS n_files, min(file_name) AS first_file,
       CASE level WHEN 'record' THEN key_name IN ('id', 'profile')
                  WHEN 'profile' THEN key_name IN ('firstName', 'lastName', 'jobHistory')
                  ELSE key_name IN ('title', 'location', 'salary', 'fromDate', 'toDate')
       END AS in_schema
FROM members GROUP BY level, key_name, json_type
