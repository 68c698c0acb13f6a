-- Each database's latest run as of every Monday.
WITH run_tables AS (
    SELECT *
    FROM metadata_history
    QUALIFY row_number() OVER (PARTITION BY database_name, table_name, extracted_at ORDER BY record_id DESC) = 1
),
totals AS (
    SELECT
        database_name,
        extracted_at,
        count(*) AS table_count,
        sum(row_count)::BIGINT AS total_rows,
        sum(len(run_tables.columns))::BIGINT AS total_columns,
        first(table_name ORDER BY row_count DESC, table_name) AS largest_table
    FROM run_tables
    GROUP BY ALL
),
mondays AS (
    SELECT
        database_name,
        unnest(range(date_trunc('week', min(extracted_at)), TIMESTAMP '2024-02-01', INTERVAL 7 DAY)) AS midnight
    FROM totals
    GROUP BY database_name
)
SELECT m.database_name, midnight::DATE AS as_of, t.* EXCLUDE (database_name)
FROM mondays m ASOF JOIN totals t ON m.database_name = t.database_name AND midnight >= extracted_at
