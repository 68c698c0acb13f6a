-- Each table's newest record as readable text.
WITH newest AS (
    SELECT *
    FROM metadata_history
    QUALIFY row_number() OVER (PARTITION BY database_name, table_name ORDER BY extracted_at DESC, record_id DESC) = 1
)
SELECT
    database_name,
    table_name,
    array_to_string(
        [
            'Table: ' || table_name,
            '  Database: ' || database_name,
            '  Row Count: ' || row_count,
            '  Last Updated: ' || last_updated,
            '  Columns:'
        ] || ['    - ' || entry.column_name || ': ' || entry.data_type FOR entry IN newest.columns],
        chr(10)
    ) AS report
FROM newest
