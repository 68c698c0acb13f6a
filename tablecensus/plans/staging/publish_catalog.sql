-- Each table of its database's latest run, with the one entity and the column records that it must have.
SELECT database_name, table_name, row_count, last_updated, 1::BIGINT AS entity_count, len(columns) AS column_records
FROM metadata_history
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY database_name)
    AND row_number() OVER (PARTITION BY database_name, table_name ORDER BY extracted_at DESC, record_id DESC) = 1
