-- Each landed table's duplicate rows and possible keys.
WITH landed AS (
    SELECT DISTINCT * FROM landed_rows
),
cells AS (
    SELECT row_id, database_name, table_name, exported_at, unnest(cells, recursive := true) FROM landed
),
sizes AS (
    SELECT database_name, table_name, count(*) AS row_count FROM landed GROUP BY ALL
),
contents AS (
    SELECT database_name, table_name, count(DISTINCT list_sort(cells)) AS different FROM landed GROUP BY ALL
),
keys AS (
    SELECT database_name, table_name, column_name, max(length(cell_text)) AS longest
    FROM cells JOIN sizes USING (database_name, table_name)
    GROUP BY database_name, table_name, column_name, row_count
    HAVING count(cell_text) = row_count AND count(DISTINCT cell_text) = count(cell_text)
)
SELECT
    database_name,
    table_name,
    row_count,
    row_count - different AS duplicate_rows,
    count(column_name)::INT AS key_count,
    first(column_name ORDER BY longest, column_name) AS best_key
FROM sizes JOIN contents USING (database_name, table_name) LEFT JOIN keys USING (database_name, table_name)
GROUP BY ALL
