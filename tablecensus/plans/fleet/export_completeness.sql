-- Every run is held against every row that its database had exported by then.
WITH recorded AS (
    SELECT database_name, table_name, extracted_at, arg_max(row_count, record_id) AS recorded_count
    FROM exporter_history GROUP BY ALL
),
counted AS (
    SELECT database_name, table_name, extracted_at, count(DISTINCT row_id) AS exported
    FROM (SELECT DISTINCT database_name, extracted_at FROM exporter_history) JOIN landed_rows USING (database_name)
    WHERE exported_at <= extracted_at
    GROUP BY ALL
)
SELECT
    database_name,
    table_name,
    extracted_at,
    recorded_count,
    coalesce(exported, 0) AS landed_count,
    recorded_count - landed_count AS missing_rows,
    CASE sign(missing_rows) WHEN 0 THEN 'complete' WHEN 1 THEN 'short' WHEN -1 THEN 'surplus' ELSE 'unrecorded' END
        AS status
FROM recorded FULL JOIN counted USING (database_name, table_name, extracted_at)
