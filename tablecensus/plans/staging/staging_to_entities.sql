-- A catalog entity for every staged element that names a table.
WITH files AS (
    SELECT DISTINCT
        file_id,
        extracted_at,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body END END AS document
    FROM staging_files
),
elements AS (
    SELECT
        file_id,
        extracted_at,
        unnest(range(1, json_array_length(document)::BIGINT + 1))::INT AS record_position,
        unnest(json_extract(document, '$[*]')) AS element
    FROM files
)
SELECT
    file_id,
    record_position,
    'hive_table' AS type_name,
    (element ->> 'table_name') AS entity_name,
    (element ->> 'database_name') || '.' || entity_name AS qualified_name,
    to_json({'typeName': type_name, 'attributes': {'name': entity_name, 'qualifiedName': qualified_name}})::VARCHAR
        AS entity_json
FROM elements
WHERE json_type(element, '$.database_name') = 'VARCHAR' AND json_type(element, '$.table_name') = 'VARCHAR'
