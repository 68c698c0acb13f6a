-- Pairs of tables with similar but unequal column names, by comparing all of them.
WITH declared AS (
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
)
SELECT *
FROM pairs
WHERE shared_columns < all_columns AND (left_database, left_table) < (right_database, right_table)
