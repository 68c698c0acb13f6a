-- Columns whose values lie within another table's unique column, by comparing all of them.
WITH landed AS (
    SELECT DISTINCT * FROM landed_rows
),
cells AS (
    SELECT row_id, database_name, table_name, exported_at, unnest(cells, recursive := true) FROM landed
),
texts AS (
    SELECT
        database_name,
        table_name,
        column_name,
        cell_text,
        count(*) OVER one_column AS different,
        max(count(*)) OVER one_column = 1 AS is_unique
    FROM cells
    WHERE cell_text IS NOT NULL
    GROUP BY database_name, table_name, column_name, cell_text
    WINDOW one_column AS (PARTITION BY database_name, table_name, column_name)
    QUALIFY different >= 10
)
SELECT
    database_name,
    c.table_name AS child_table,
    c.column_name AS child_column,
    p.table_name AS parent_table,
    p.column_name AS parent_column,
    c.different AS child_distinct,
    p.different AS parent_distinct,
    count(*) AS shared_distinct
FROM texts c JOIN texts p USING (database_name, cell_text)
WHERE p.is_unique AND c.table_name <> p.table_name
GROUP BY ALL
HAVING 10 * shared_distinct >= 9 * child_distinct
