-- How far stewards' tags cover each database's declared columns.
WITH declared AS (
    SELECT DISTINCT database_name, table_name, column_name, true AS is_declared
    FROM catalog_columns
    WHERE table_schema = 'public'
),
tagged AS (
    SELECT database_name, table_name, column_name, count(DISTINCT tag) AS opinions FROM column_tags GROUP BY ALL
)
SELECT
    coalesce(any_value(team), 'unassigned') AS team,
    database_name,
    count(is_declared) AS declared_columns,
    count(opinions) FILTER (is_declared) AS tagged_columns,
    count(*) FILTER (is_declared AND opinions > 1) AS disputed_columns,
    count(*) FILTER (is_declared IS NULL) AS stale_tags,
    tagged_columns / nullif(declared_columns, 0) AS tagged_share
FROM declared
FULL JOIN tagged USING (database_name, table_name, column_name)
LEFT JOIN source_databases USING (database_name)
GROUP BY database_name
