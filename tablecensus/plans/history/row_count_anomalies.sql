-- Daily changes that lie more than ten spreads from the table's median change.
WITH daily AS (
    SELECT database_name, table_name, extracted_at::DATE AS run_date, row_count
    FROM metadata_history
    QUALIFY row_number() OVER (
        PARTITION BY database_name, table_name, run_date ORDER BY extracted_at DESC, record_id DESC
    ) = 1
),
changes AS (
    SELECT
        * EXCLUDE (row_count),
        floor((row_count - lag(row_count) OVER in_order) / (run_date - lag(run_date) OVER in_order))::BIGINT
            AS daily_change
    FROM daily
    WINDOW in_order AS (PARTITION BY database_name, table_name ORDER BY run_date)
    QUALIFY daily_change IS NOT NULL
),
centred AS (
    SELECT *, median(daily_change::DOUBLE) OVER (PARTITION BY database_name, table_name) AS usual_change
    FROM changes
    QUALIFY count(*) OVER (PARTITION BY database_name, table_name) >= 8
)
SELECT
    *,
    median(abs(daily_change - usual_change)) OVER (PARTITION BY database_name, table_name) AS spread,
    if(daily_change > usual_change, 'leap', 'drop') AS direction
FROM centred
QUALIFY abs(daily_change - usual_change) > 10 * greatest(spread, 1)
