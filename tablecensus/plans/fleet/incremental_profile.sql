-- A full profile of all rows so far, at the end of every month.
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
),
timed AS (
    SELECT database_name, table_name, date_trunc('month', exported_at)::DATE AS month, moment
    FROM landed
    LEFT JOIN (SELECT row_id, moment FROM times JOIN listed USING (database_name, table_name, column_name))
        USING (row_id)
)
SELECT
    load_month,
    database_name,
    table_name,
    count(*) FILTER (month = load_month) AS rows_added,
    count(*) AS row_count,
    max(moment) AS latest_time
FROM timed JOIN (SELECT DISTINCT month AS load_month FROM timed) ON month <= load_month
GROUP BY load_month, database_name, table_name
