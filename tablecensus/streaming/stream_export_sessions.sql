-- The sessions once all rows have arrived.
WITH landed AS (
    SELECT DISTINCT * FROM landed_rows
),
marked AS (
    SELECT *, coalesce(exported_at > lag(exported_at) OVER in_order + INTERVAL 30 MINUTE, true) AS begins
    FROM landed
    WINDOW in_order AS (PARTITION BY database_name, table_name ORDER BY exported_at)
),
numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY database_name, table_name ORDER BY exported_at) AS session_no
    FROM marked
)
SELECT
    database_name,
    table_name,
    min(exported_at) AS session_start,
    max(exported_at) AS session_end,
    count(*) AS row_count
FROM numbered
GROUP BY database_name, table_name, session_no
