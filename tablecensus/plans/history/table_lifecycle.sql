-- Tables that are in just one of two consecutive runs.
WITH run_tables AS (
    SELECT *
    FROM metadata_history
    QUALIFY row_number() OVER (PARTITION BY database_name, table_name, extracted_at ORDER BY record_id DESC) = 1
),
runs AS (
    SELECT *, lag(extracted_at) OVER in_order AS previous_run, lead(extracted_at) OVER in_order AS next_run
    FROM (SELECT DISTINCT database_name, extracted_at FROM metadata_history)
    WINDOW in_order AS (PARTITION BY database_name ORDER BY extracted_at)
),
entering AS (
    SELECT t.*
    FROM run_tables t JOIN runs USING (database_name, extracted_at)
    WHERE previous_run IS NOT NULL AND NOT EXISTS (
        FROM run_tables o
        WHERE o.database_name = t.database_name AND o.table_name = t.table_name AND o.extracted_at = previous_run
    )
),
leaving AS (
    SELECT t.* REPLACE (next_run AS extracted_at)
    FROM run_tables t JOIN runs USING (database_name, extracted_at)
    WHERE next_run IS NOT NULL AND NOT EXISTS (
        FROM run_tables o
        WHERE o.database_name = t.database_name AND o.table_name = t.table_name AND o.extracted_at = next_run
    )
)
SELECT
    e.database_name,
    e.table_name,
    e.extracted_at,
    CASE WHEN gone THEN 'vanished' WHEN seen.extracted_at IS NULL THEN 'appeared' ELSE 'returned' END AS event_kind,
    seen.extracted_at AS last_seen_at
FROM (SELECT *, false AS gone FROM entering UNION ALL SELECT *, true FROM leaving) e
ASOF LEFT JOIN run_tables seen
    ON e.database_name = seen.database_name AND e.table_name = seen.table_name AND e.extracted_at > seen.extracted_at
