-- The records of users and products, with their declared columns.
WITH measured AS (
    SELECT 1 AS list_position, 'users' AS table_name, count(*) AS row_count, max(created_at) AS latest FROM users
    UNION ALL SELECT 2, 'products', count(*), max(last_modified) FROM products
),
declared AS (
    SELECT DISTINCT * FROM catalog_columns WHERE table_schema = 'public'
)
SELECT
    list_position,
    'metadata_source' AS database_name,
    table_name,
    row_count,
    coalesce(replace(strftime(latest, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''), '2024-02-01T00:00:00') AS last_updated,
    (
        SELECT to_json(coalesce(list(struct_pack(column_name, data_type) ORDER BY ordinal_position, column_name), []))
        FROM declared c
        WHERE c.database_name = 'metadata_source' AND c.table_name = measured.table_name
    )::VARCHAR AS columns_json
FROM measured
