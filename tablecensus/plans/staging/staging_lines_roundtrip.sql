-- Every record of the history, once and unchanged.
WITH records AS (
    SELECT DISTINCT * FROM metadata_history
)
SELECT
    record_id,
    extracted_at,
    database_name,
    table_name,
    row_count,
    last_updated,
    to_json(records.columns)::VARCHAR AS columns_json
FROM records
