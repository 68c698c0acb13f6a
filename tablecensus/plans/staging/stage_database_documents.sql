-- The records of each database's newest run, in order.
WITH records AS (
    SELECT DISTINCT * FROM metadata_history
)
SELECT
    database_name,
    row_number() OVER (PARTITION BY database_name, extracted_at ORDER BY record_id)::INT AS record_position,
    table_name,
    row_count,
    last_updated,
    to_json(records.columns)::VARCHAR AS columns_json
FROM records
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY database_name)
