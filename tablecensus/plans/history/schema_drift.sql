-- Columns added, dropped or retyped against each table's preceding record.
WITH records AS (
    SELECT DISTINCT * FROM metadata_history
),
paired AS (
    SELECT *, lag(records.columns) OVER in_order AS earlier
    FROM records
    WINDOW in_order AS (PARTITION BY database_name, table_name ORDER BY extracted_at, record_id)
    QUALIFY earlier IS NOT NULL
),
compared AS (
    SELECT record_id, column_name, o.data_type AS old_type, n.data_type AS new_type
    FROM (SELECT record_id, unnest(earlier, recursive := true) FROM paired) o
    FULL JOIN (SELECT record_id, unnest(paired.columns, recursive := true) FROM paired) n USING (record_id, column_name)
)
SELECT
    record_id,
    column_name,
    database_name,
    table_name,
    extracted_at,
    CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped' ELSE 'retyped' END AS change_kind,
    old_type,
    new_type
FROM compared
JOIN records USING (record_id)
LEFT JOIN type_map ON data_type = if(contains(old_type, '('), new_type, old_type)
WHERE CASE
    WHEN old_type IS NULL OR new_type IS NULL THEN true
    WHEN contains(old_type, '(') = contains(new_type, '(') THEN old_type <> new_type
    ELSE split_part(coalesce(spark_type, 'StringType()'), '(', 1)
        <> split_part(if(contains(old_type, '('), old_type, new_type), '(', 1)
END
