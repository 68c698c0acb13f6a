-- The valid staged records that the history lacks, numbered on from its last record.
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
records AS (
    SELECT *, list_transform(entries, lambda entry: [(entry ->> 'column_name'), (entry ->> 'data_type')]) AS listed
    FROM judged
    WHERE verdict = 'valid'
),
added AS (
    SELECT *
    FROM records ANTI JOIN metadata_history USING (database_name, table_name, extracted_at)
    QUALIFY row_number() OVER (
        PARTITION BY extracted_at, database_name, table_name, row_count, last_updated, listed
        ORDER BY file_id, record_position
    ) = 1
)
SELECT
    (SELECT coalesce(max(record_id), 0) FROM metadata_history)
        + row_number() OVER (ORDER BY file_id, record_position) AS record_id,
    extracted_at,
    database_name,
    table_name,
    row_count,
    last_updated,
    len(listed)::INT AS column_count
FROM added
