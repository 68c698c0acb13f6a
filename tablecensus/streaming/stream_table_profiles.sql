-- Every table's profile once all rows have arrived.
WITH landed AS (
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
listed AS (
    SELECT database_name, table_name, timestamp_column AS column_name
    FROM work_list
    QUALIFY row_number() OVER (PARTITION BY database_name, table_name ORDER BY entry_id) = 1
)
SELECT
    database_name,
    table_name,
    count(*) AS row_count,
    coalesce(replace(strftime(max(moment), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''), '2024-02-01T00:00:00')
        AS last_updated,
    max(landed.exported_at) AS last_exported_at
FROM landed
LEFT JOIN listed USING (database_name, table_name)
LEFT JOIN times USING (database_name, table_name, column_name, row_id)
GROUP BY database_name, table_name
