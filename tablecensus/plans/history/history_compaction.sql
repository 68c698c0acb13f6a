-- The records that compaction keeps.
WITH records AS (
    SELECT DISTINCT * FROM metadata_history
)
SELECT
    record_id,
    database_name,
    table_name,
    extracted_at,
    row_count,
    CASE
        WHEN row_number() OVER in_order = 1 THEN 'first'
        WHEN records.columns <> lag(records.columns) OVER in_order THEN 'schema_change'
        WHEN extracted_at >= TIMESTAMP '2024-01-02' THEN 'recent'
        WHEN row_number() OVER week_backwards = 1 THEN 'week_end'
    END AS reason
FROM records
WINDOW in_order AS (PARTITION BY database_name, table_name ORDER BY extracted_at, record_id),
    week_backwards AS (
        PARTITION BY database_name, table_name, yearweek(extracted_at) ORDER BY extracted_at DESC, record_id DESC
    )
QUALIFY reason IS NOT NULL
