-- Months in which a column's share of non-null cells is four standard errors from the month before.
WITH landed AS (
    SELECT DISTINCT *, date_trunc('month', exported_at)::DATE AS month FROM landed_rows
),
cells AS (
    SELECT database_name, table_name, month, unnest(cells, recursive := true) FROM landed
),
counts AS (
    SELECT database_name, table_name, column_name, month, row_count, coalesce(filled, 0) AS filled
    FROM (SELECT database_name, table_name, month, count(*) AS row_count FROM landed GROUP BY ALL)
    JOIN (SELECT DISTINCT database_name, table_name, column_name FROM cells) USING (database_name, table_name)
    LEFT JOIN (SELECT database_name, table_name, column_name, month, count(cell_text) AS filled FROM cells GROUP BY ALL)
        USING (database_name, table_name, column_name, month)
),
steps AS (
    SELECT
        *,
        lag(month) OVER in_order AS previous_month,
        lag(row_count) OVER in_order AS previous_rows,
        lag(filled) OVER in_order / previous_rows AS previous_share,
        (filled + lag(filled) OVER in_order) / (row_count + previous_rows) AS pooled
    FROM counts
    WINDOW in_order AS (PARTITION BY database_name, table_name, column_name ORDER BY month)
)
SELECT
    database_name,
    table_name,
    column_name,
    month,
    previous_month,
    row_count,
    filled / row_count AS filled_share,
    previous_share,
    (filled_share - previous_share) / sqrt(pooled * (1 - pooled) * (1 / row_count + 1 / previous_rows)) AS z_score
FROM steps
WHERE pooled > 0 AND pooled < 1 AND abs(z_score) >= 4
