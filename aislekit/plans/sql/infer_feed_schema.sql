WITH elements AS (
    SELECT file_name, generate_subscripts(items, 1)::INT - 1 AS record_no, unnest(items) AS element
    FROM (SELECT file_name, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS items FROM feed_files)
),
objects AS (
    SELECT file_name, 'record' AS scope, element AS object FROM elements WHERE json_type(element) = 'OBJECT'
    UNION ALL
    SELECT file_name, 'details', element -> '$.Details' FROM elements WHERE json_type(element, '$.Details') = 'OBJECT'
),
members AS (
    SELECT file_name, scope, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type
    FROM (SELECT *, unnest(json_keys(object)) AS field_name, unnest(json_type(object, '$.*')) AS kind FROM objects)
)
SELECT scope, field_name, json_type, count(*) AS occurrences, count(DISTINCT file_name) AS file_count,
       count(*) FILTER (json_type <> 'null') OVER (PARTITION BY scope, field_name) > 1 AS mixed
FROM members
GROUP BY scope, field_name, json_type
