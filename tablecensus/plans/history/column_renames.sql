-- Columns that gave way to a new one of the same type in the same place.
WITH records AS (
    SELECT DISTINCT * FROM metadata_history
),
paired AS (
    SELECT *, records.columns AS later, lag(records.columns) OVER in_order AS earlier
    FROM records
    WINDOW in_order AS (PARTITION BY database_name, table_name ORDER BY extracted_at, record_id)
),
places AS (
    SELECT *, unnest(range(1, least(len(earlier), len(later)) + 1))::INT AS column_position
    FROM paired
    WHERE earlier IS NOT NULL
),
compared AS (
    SELECT
        *,
        earlier[column_position].column_name AS old_name,
        later[column_position].column_name AS new_name,
        earlier[column_position].data_type AS old_type,
        later[column_position].data_type AS new_type
    FROM places
)
SELECT record_id, column_position, database_name, table_name, extracted_at, old_name, new_name
FROM compared
LEFT JOIN type_map ON data_type = if(contains(old_type, '('), new_type, old_type)
WHERE NOT list_contains(list_transform(later, lambda entry: entry.column_name), old_name)
  AND NOT list_contains(list_transform(earlier, lambda entry: entry.column_name), new_name)
  AND CASE
    WHEN contains(old_type, '(') = contains(new_type, '(') THEN old_type = new_type
    ELSE split_part(coalesce(spark_type, 'StringType()'), '(', 1)
        = split_part(if(contains(old_type, '('), old_type, new_type), '(', 1)
  END
