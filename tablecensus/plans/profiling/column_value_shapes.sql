-- The three most frequent formats of every landed column.
WITH landed AS (
    SELECT DISTINCT * FROM landed_rows
),
cells AS (
    SELECT database_name, table_name, unnest(cells, recursive := true) FROM landed
),
shapes AS (
    SELECT *, regexp_replace(regexp_replace(cell_text, '\pL+( +\pL+)*', 'a', 'g'), '[0-9]+', '9', 'g') AS shape
    FROM cells
    WHERE cell_text IS NOT NULL
)
SELECT
    database_name,
    table_name,
    column_name,
    (row_number() OVER (one_column ORDER BY count(*) DESC, shape))::INT AS shape_rank,
    shape,
    count(*) AS frequency,
    count(*) / sum(count(*)) OVER one_column AS share
FROM shapes
GROUP BY database_name, table_name, column_name, shape
WINDOW one_column AS (PARTITION BY database_name, table_name, column_name)
QUALIFY shape_rank <= 3
