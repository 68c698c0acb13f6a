-- What a stopped and restarted extraction must end up with, apart from the attempt of each entry.
WITH declared AS (
    SELECT DISTINCT * FROM catalog_columns WHERE table_schema = 'public'
),
landed AS (
    SELECT DISTINCT * FROM landed_rows
),
cells AS (
    SELECT row_id, database_name, table_name, exported_at, unnest(cells, recursive := true) FROM landed
),
times AS (
    SELECT *, try_cast(cell_text AS TIMESTAMP) AS moment
    FROM cells
    WHERE regexp_full_match(cell_text, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
      AND cell_text NOT LIKE '0000%'
),
sizes AS (
    SELECT database_name, table_name, count(*) AS row_count FROM landed GROUP BY ALL
),
latest_times AS (
    SELECT database_name, table_name, column_name AS timestamp_column, max(moment) AS latest FROM times GROUP BY ALL
),
widths AS (
    SELECT database_name, table_name, count(*)::INT AS width FROM declared GROUP BY ALL
)
SELECT
    entry_id,
    database_name,
    table_name,
    if(width IS NULL, 'missing_table', 'done') AS status,
    coalesce(width, 0) AS column_count,
    if(width IS NULL, NULL, coalesce(row_count, 0)) AS row_count,
    if(width IS NULL, NULL, latest) AS latest_time
FROM work_list
LEFT JOIN widths USING (database_name, table_name)
LEFT JOIN sizes USING (database_name, table_name)
LEFT JOIN latest_times USING (database_name, table_name, timestamp_column)
