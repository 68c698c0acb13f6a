-- The five most frequent values of every landed column.
WITH landed AS (
    SELECT DISTINCT * FROM landed_rows
),
cells AS (
    SELECT row_id, database_name, table_name, exported_at, unnest(cells, recursive := true) FROM landed
)
SELECT
    database_name,
    table_name,
    column_name,
    (row_number() OVER (one_column ORDER BY count(*) DESC, cell_text))::INT AS value_rank,
    cell_text,
    count(*) AS frequency,
    count(*) / sum(count(*)) OVER one_column AS share
FROM cells
WHERE cell_text IS NOT NULL
GROUP BY database_name, table_name, column_name, cell_text
WINDOW one_column AS (PARTITION BY database_name, table_name, column_name)
QUALIFY value_rank <= 5
