-- Stretches of records with equal columns.
WITH records AS (
    SELECT DISTINCT * FROM metadata_history
),
marked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY database_name, table_name ORDER BY extracted_at, record_id)
        - row_number() OVER (
            PARTITION BY database_name, table_name, records.columns ORDER BY extracted_at, record_id
        ) AS stretch,
        row_number() OVER (PARTITION BY database_name, table_name ORDER BY extracted_at DESC, record_id DESC) AS age
    FROM records
)
SELECT
    database_name,
    table_name,
    (row_number() OVER in_order)::INT AS version_no,
    min(extracted_at) AS valid_from,
    lead(min(extracted_at)) OVER in_order AS valid_to,
    count(*) AS record_count,
    len(marked.columns)::INT AS column_count
FROM marked
GROUP BY database_name, table_name, marked.columns, stretch
WINDOW in_order AS (PARTITION BY database_name, table_name ORDER BY max(age) DESC)
