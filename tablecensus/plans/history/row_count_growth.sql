-- Each table's last record of every week, against the one before.
WITH weekly AS (
    SELECT *, date_trunc('week', extracted_at)::DATE AS week_start
    FROM metadata_history
    QUALIFY row_number() OVER (
        PARTITION BY database_name, table_name, week_start ORDER BY extracted_at DESC, record_id DESC
    ) = 1
)
SELECT
    database_name,
    table_name,
    week_start,
    row_count,
    row_count - lag(row_count) OVER in_order AS row_change,
    row_change / ((epoch_us(extracted_at) - epoch_us(lag(extracted_at) OVER in_order)) / 86400e6) AS rows_per_day,
    row_change / nullif(lag(row_count) OVER in_order, 0) AS growth_ratio
FROM weekly
WINDOW in_order AS (PARTITION BY database_name, table_name ORDER BY week_start)
