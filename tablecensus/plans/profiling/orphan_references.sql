-- Cells of columns x_id that match no id in table x or xs.
WITH declared AS (
    SELECT DISTINCT * FROM catalog_columns WHERE table_schema = 'public'
),
landed AS (
    SELECT DISTINCT * FROM landed_rows
),
cells AS (
    SELECT * FROM (SELECT database_name, table_name, unnest(cells, recursive := true) FROM landed)
    WHERE cell_text IS NOT NULL
),
ids AS (
    SELECT DISTINCT database_name, table_name AS parent_table, cell_text, true AS found
    FROM cells SEMI JOIN declared USING (database_name, table_name)
    WHERE column_name = 'id'
),
links AS (
    SELECT database_name, table_name, column_name, parent_table
    FROM declared JOIN (SELECT DISTINCT database_name, table_name AS parent_table FROM declared) USING (database_name)
    WHERE ends_with(column_name, '_id') AND column_name <> '_id' AND parent_table <> table_name
      AND parent_table IN (column_name[:-4], column_name[:-4] || 's')
)
SELECT
    database_name,
    table_name,
    column_name,
    parent_table,
    count(*) AS reference_count,
    count(*) FILTER (found IS NULL) AS orphan_count,
    count(DISTINCT cell_text) FILTER (found IS NULL) AS orphan_values,
    bool_or(has_ids IS NOT NULL) AS parent_landed
FROM cells
JOIN links USING (database_name, table_name, column_name)
LEFT JOIN ids USING (database_name, parent_table, cell_text)
LEFT JOIN (SELECT DISTINCT database_name, parent_table, true AS has_ids FROM ids) USING (database_name, parent_table)
GROUP BY ALL
