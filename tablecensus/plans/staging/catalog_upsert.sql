-- The catalog after merging the staged records into it.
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
),
judged AS (
    SELECT
        * EXCLUDE (element),
        (element ->> 'database_name') AS database_name,
        (element ->> 'table_name') AS table_name,
        try_cast(element ->> 'row_count' AS BIGINT) AS row_count,
        (element ->> 'last_updated') AS last_updated,
        json_extract(element, '$.columns[*]') AS entries,
        CASE
            WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN json_type(element, '$.database_name') IS DISTINCT FROM 'VARCHAR'
              OR json_type(element, '$.table_name') IS DISTINCT FROM 'VARCHAR' THEN 'bad_name'
            WHEN json_type(element, '$.row_count') NOT IN ('BIGINT', 'UBIGINT')
              OR coalesce(row_count, -1) < 0 THEN 'bad_row_count'
            WHEN json_type(element, '$.last_updated') IS DISTINCT FROM 'VARCHAR' THEN 'bad_last_updated'
            WHEN json_type(element, '$.columns') IS DISTINCT FROM 'ARRAY' OR len(list_filter(
                entries,
                lambda entry: json_type(entry, '$.column_name') IS DISTINCT FROM 'VARCHAR'
                           OR json_type(entry, '$.data_type') IS DISTINCT FROM 'VARCHAR'
            )) > 0 THEN 'bad_columns'
            ELSE 'valid'
        END AS verdict
    FROM elements
),
newest AS (
    SELECT *
    FROM metadata_history
    QUALIFY row_number() OVER (PARTITION BY database_name, table_name ORDER BY extracted_at DESC, record_id DESC) = 1
),
offers AS (
    SELECT *
    FROM judged
    WHERE verdict = 'valid'
    QUALIFY row_number() OVER (
        PARTITION BY database_name, table_name ORDER BY extracted_at DESC, file_id DESC, record_position DESC
    ) = 1
)
SELECT
    database_name,
    table_name,
    CASE
        WHEN n.record_id IS NULL THEN 'inserted'
        WHEN o.file_id IS NULL THEN 'untouched'
        WHEN o.extracted_at > n.extracted_at THEN 'updated'
        ELSE 'kept'
    END AS action,
    greatest(o.extracted_at, n.extracted_at) AS extracted_at,
    if(action IN ('inserted', 'updated'), o.row_count, n.row_count) AS row_count,
    if(action IN ('inserted', 'updated'), o.last_updated, n.last_updated) AS last_updated,
    if(action IN ('inserted', 'updated'), len(o.entries), len(n.columns))::INT AS column_count
FROM newest n FULL JOIN offers o USING (database_name, table_name)
