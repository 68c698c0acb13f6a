-- The rows that each listed table has exported since its latest record.
WITH listed AS (
    SELECT database_name, table_name, min(entry_id) AS entry_id, max(extracted_at) AS last_extracted_at
    FROM work_list LEFT JOIN metadata_history USING (database_name, table_name)
    GROUP BY ALL
)
SELECT
    entry_id,
    t.database_name,
    t.table_name,
    CASE
        WHEN last_extracted_at IS NULL THEN 'never_extracted'
        WHEN count(row_id) > 0 THEN 'changed'
        ELSE 'unchanged'
    END AS status,
    last_extracted_at,
    count(DISTINCT row_id) AS new_rows,
    min(exported_at) AS waiting_since
FROM listed t
LEFT JOIN landed_rows r
    ON r.database_name = t.database_name AND r.table_name = t.table_name
    AND exported_at > coalesce(last_extracted_at, '-infinity')
GROUP BY entry_id, t.database_name, t.table_name, last_extracted_at
