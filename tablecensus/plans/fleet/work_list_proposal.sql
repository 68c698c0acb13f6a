-- Unlisted tables with their best timestamp column.
WITH declared AS (
    SELECT DISTINCT * FROM catalog_columns WHERE table_schema = 'public'
),
classed AS (
    SELECT
        *,
        CASE
            WHEN data_type <> 'date' AND data_type NOT LIKE 'timestamp%' THEN 4
            WHEN lower(column_name) LIKE '%modif%' OR lower(column_name) LIKE '%updat%' THEN 1
            WHEN lower(column_name) LIKE '%creat%' THEN 2
            ELSE 3
        END AS class
    FROM declared ANTI JOIN work_list USING (database_name, table_name)
)
SELECT
    database_name,
    table_name,
    if(class < 4, column_name, NULL) AS timestamp_column,
    ['modified', 'created', 'other', 'none'][class] AS reason,
    (count(*) FILTER (class < 4) OVER (PARTITION BY database_name, table_name))::INT AS candidate_count
FROM classed
QUALIFY row_number() OVER (PARTITION BY database_name, table_name ORDER BY class, ordinal_position, column_name) = 1
