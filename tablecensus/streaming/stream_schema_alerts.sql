-- The alerts once all rows have arrived.
WITH declared AS (
    SELECT DISTINCT * FROM catalog_columns WHERE table_schema = 'public'
),
tables AS (
    SELECT DISTINCT database_name, table_name FROM declared
),
landed AS (
    SELECT DISTINCT * FROM landed_rows
),
cells AS (
    SELECT row_id, database_name, table_name, exported_at, unnest(cells, recursive := true) FROM landed
),
raised AS (
    SELECT database_name, table_name, 'unknown_table' AS alert, '' AS column_name, exported_at
    FROM landed ANTI JOIN tables USING (database_name, table_name)
    UNION ALL
    SELECT database_name, table_name, 'unknown_column', column_name, exported_at
    FROM cells
    JOIN tables USING (database_name, table_name)
    ANTI JOIN declared USING (database_name, table_name, column_name)
    UNION ALL
    SELECT database_name, table_name, 'absent_column', column_name, exported_at
    FROM landed JOIN declared USING (database_name, table_name) ANTI JOIN cells USING (row_id, column_name)
)
SELECT
    * EXCLUDE (exported_at),
    count(*) AS row_count,
    min(exported_at) AS first_exported_at,
    max(exported_at) AS last_exported_at
FROM raised
GROUP BY ALL
