-- Tables that share their layout with another.
WITH declared AS (
    SELECT DISTINCT * FROM catalog_columns WHERE table_schema = 'public'
),
layouts AS (
    SELECT database_name, table_name, list([column_name, data_type] ORDER BY ordinal_position, column_name) AS layout
    FROM declared
    GROUP BY ALL
)
SELECT
    database_name,
    table_name,
    first(database_name) OVER (alike ORDER BY database_name, table_name) AS leader_database,
    first(table_name) OVER (alike ORDER BY database_name, table_name) AS leader_table,
    count(*) OVER alike AS group_size,
    count(DISTINCT database_name) OVER alike AS database_count,
    len(layout)::INT AS column_count
FROM layouts
WINDOW alike AS (PARTITION BY layout)
QUALIFY group_size > 1
