-- Tables that differ between the last run of 2023 and the latest run.
WITH run_tables AS (
    SELECT *
    FROM metadata_history
    QUALIFY row_number() OVER (PARTITION BY database_name, table_name, extracted_at ORDER BY record_id DESC) = 1
),
latest AS (
    SELECT * FROM run_tables QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY database_name)
),
published AS (
    SELECT *
    FROM run_tables
    WHERE extracted_at < TIMESTAMP '2024-01-01'
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY database_name)
)
SELECT
    database_name,
    table_name,
    database_name || '.' || table_name AS qualified_name,
    CASE WHEN p.record_id IS NULL THEN 'create' WHEN l.record_id IS NULL THEN 'delete' ELSE 'update' END AS operation,
    p.row_count AS old_row_count,
    l.row_count AS new_row_count,
    p.columns <> l.columns AS columns_changed
FROM published p FULL JOIN latest l USING (database_name, table_name)
WHERE p.row_count IS DISTINCT FROM l.row_count OR p.columns <> l.columns
