-- The latest runs' tables against the declared ones.
WITH run_tables AS (
    SELECT *
    FROM metadata_history
    QUALIFY row_number() OVER (PARTITION BY database_name, table_name, extracted_at ORDER BY record_id DESC) = 1
),
latest AS (
    SELECT * FROM run_tables QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY database_name)
),
declared AS (
    SELECT DISTINCT * FROM catalog_columns WHERE table_schema = 'public'
),
compared AS (
    SELECT
        database_name,
        table_name,
        extracted_at,
        coalesce([entry.column_name FOR entry IN latest.columns], []) AS recorded,
        coalesce(names, []) AS current
    FROM latest
    FULL JOIN (SELECT database_name, table_name, list(column_name) AS names FROM declared GROUP BY ALL)
        USING (database_name, table_name)
)
SELECT
    database_name,
    table_name,
    CASE
        WHEN extracted_at IS NULL THEN 'unrecorded'
        WHEN len(current) = 0 THEN 'gone'
        WHEN list_sort(recorded) = list_sort(current) THEN 'current'
        ELSE 'outdated'
    END AS status,
    (len(current) - len(list_intersect(current, recorded)))::INT AS unrecorded_columns,
    (len(recorded) - len(list_intersect(current, recorded)))::INT AS vanished_columns,
    extracted_at
FROM compared
