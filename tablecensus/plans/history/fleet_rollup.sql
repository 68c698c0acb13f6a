-- Totals over the latest runs: per database, per team and overall.
WITH run_tables AS (
    SELECT *
    FROM metadata_history
    QUALIFY row_number() OVER (PARTITION BY database_name, table_name, extracted_at ORDER BY record_id DESC) = 1
),
latest AS (
    SELECT * FROM run_tables QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY database_name)
),
owned AS (
    SELECT latest.*, coalesce(team, 'unassigned') AS team FROM latest LEFT JOIN source_databases USING (database_name)
),
scoped AS (
    SELECT 'database' AS scope, team AS scope_team, database_name AS scope_database, * FROM owned
    UNION ALL SELECT 'team', team, '', * FROM owned
    UNION ALL SELECT 'all', '', '', * FROM owned
)
SELECT
    scope,
    scope_team AS team,
    scope_database AS database_name,
    count(DISTINCT scoped.database_name) AS database_count,
    count(*) AS table_count,
    count(*) FILTER (row_count = 0) AS empty_tables,
    sum(len(scoped.columns))::BIGINT AS total_columns,
    sum(row_count)::BIGINT AS total_rows,
    max(row_count) AS max_rows
FROM scoped
GROUP BY scope, scope_team, scope_database
