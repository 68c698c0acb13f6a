-- Every table with all the tables that chains of similar ones lead to.
WITH RECURSIVE declared AS (
    SELECT DISTINCT * FROM catalog_columns WHERE table_schema = 'public'
),
names AS (
    SELECT database_name, table_name, column_name, count(*) OVER (PARTITION BY database_name, table_name) AS width
    FROM declared
),
pairs AS (
    SELECT
        a.database_name AS left_database,
        a.table_name AS left_table,
        b.database_name AS right_database,
        b.table_name AS right_table,
        count(*)::INT AS shared_columns,
        (min(a.width + b.width) - count(*))::INT AS all_columns
    FROM names a JOIN names b USING (column_name)
    GROUP BY ALL
    HAVING 5 * shared_columns >= 4 * all_columns
),
reached AS (
    SELECT left_database AS database_name, left_table AS table_name, right_database, right_table FROM pairs
    UNION
    SELECT r.database_name, r.table_name, p.right_database, p.right_table
    FROM reached r JOIN pairs p ON p.left_database = r.right_database AND p.left_table = r.right_table
),
variants AS (
    SELECT database_name AS right_database, table_name AS right_table, list(column_name ORDER BY column_name) AS variant
    FROM declared
    GROUP BY ALL
)
SELECT
    database_name,
    table_name,
    min(right_database) AS family_database,
    first(right_table ORDER BY right_database, right_table) AS family_table,
    count(*) AS family_size,
    count(DISTINCT variant) AS variant_count
FROM reached JOIN variants USING (right_database, right_table)
GROUP BY database_name, table_name
