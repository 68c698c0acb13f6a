-- Long stretches of records with equal row count and last change.
WITH records AS (
    SELECT DISTINCT * FROM metadata_history
),
marked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY database_name, table_name ORDER BY extracted_at, record_id)
        - row_number() OVER (
            PARTITION BY database_name, table_name, row_count, last_updated ORDER BY extracted_at, record_id
        ) AS stretch,
        row_number() OVER (PARTITION BY database_name, table_name ORDER BY extracted_at DESC, record_id DESC) AS age
    FROM records
)
SELECT
    database_name,
    table_name,
    min(extracted_at) AS stalled_from,
    max(extracted_at) AS stalled_to,
    count(*) AS record_count,
    row_count,
    min(age) = 1 AS ongoing
FROM marked
GROUP BY database_name, table_name, row_count, last_updated, stretch
HAVING record_count >= 3 AND stalled_to >= stalled_from + INTERVAL 14 DAY
