-- The ordered columns of every listed table.
WITH declared AS (
    SELECT DISTINCT * FROM catalog_columns WHERE table_schema = 'public'
)
SELECT
    database_name,
    table_name,
    row_number() OVER (PARTITION BY database_name, table_name ORDER BY ordinal_position, column_name)::INT
        AS column_position,
    column_name,
    data_type,
    ordinal_position
FROM declared SEMI JOIN work_list USING (database_name, table_name)
