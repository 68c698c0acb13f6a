-- Each table's least-squares line through its daily row counts.
WITH daily AS (
    SELECT database_name, table_name, extracted_at::DATE AS run_date, row_count
    FROM metadata_history
    QUALIFY row_number() OVER (
        PARTITION BY database_name, table_name, run_date ORDER BY extracted_at DESC, record_id DESC
    ) = 1
)
SELECT
    database_name,
    table_name,
    count(*)::INT AS point_count,
    regr_slope(row_count - base, day) AS rows_per_day,
    greatest(min(base) + regr_intercept(row_count - base, day), 0) AS forecast_rows,
    forecast_rows > 2147483647 AS exceeds_int32
FROM (
    SELECT *, run_date - DATE '2024-05-01' AS day, min(row_count) OVER (PARTITION BY database_name, table_name) AS base
    FROM daily
)
GROUP BY database_name, table_name
HAVING point_count >= 5
