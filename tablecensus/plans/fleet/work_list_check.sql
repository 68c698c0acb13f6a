-- A verdict on every work list entry.
WITH declared AS (
    SELECT DISTINCT * FROM catalog_columns WHERE table_schema = 'public'
),
findings AS (
    SELECT
        work_list.*,
        count(column_name) AS width,
        min(data_type) FILTER (column_name = timestamp_column) AS data_type,
        min(column_name) FILTER (lower(trim(column_name, ' ')) = lower(trim(timestamp_column, ' '))) AS lookalike
    FROM work_list LEFT JOIN declared USING (database_name, table_name)
    GROUP BY ALL
)
SELECT
    entry_id,
    CASE
        WHEN width = 0 THEN 'missing_table'
        WHEN coalesce(timestamp_column, '') = '' THEN 'no_column_given'
        WHEN data_type = 'date' OR data_type LIKE 'timestamp%' THEN 'ok'
        WHEN data_type IS NOT NULL THEN 'not_temporal'
        WHEN lookalike IS NOT NULL THEN 'near_miss'
        ELSE 'missing_column'
    END AS verdict,
    if(verdict = 'near_miss', lookalike, NULL) AS suggested_column,
    nullif(min(entry_id) OVER (PARTITION BY database_name, table_name), entry_id) AS repeats_entry_id
FROM findings
