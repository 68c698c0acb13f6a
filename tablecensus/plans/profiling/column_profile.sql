-- The profile of every landed column.
WITH landed AS (
    SELECT DISTINCT * FROM landed_rows
),
cells AS (
    SELECT row_id, database_name, table_name, exported_at, unnest(cells, recursive := true) FROM landed
),
sizes AS (
    SELECT database_name, table_name, count(*) AS row_count FROM landed GROUP BY ALL
)
SELECT
    database_name,
    table_name,
    column_name,
    row_count,
    row_count - count(*) AS absent_count,
    count(*) - count(cell_text) AS null_count,
    count(cell_text) AS value_count,
    count(*) FILTER (cell_text = '') AS empty_count,
    count(DISTINCT cell_text) AS distinct_count,
    max(length(cell_text))::INT AS max_length,
    avg(length(cell_text)) AS mean_length,
    min(cell_text) AS min_text,
    max(cell_text) AS max_text
FROM cells JOIN sizes USING (database_name, table_name)
GROUP BY database_name, table_name, column_name, row_count
