-- The records of users and products, with Spark type names.
WITH measured AS (
    SELECT 1 AS list_position, 'users' AS table_name, count(*) AS row_count, max(created_at) AS latest FROM users
    UNION ALL SELECT 2, 'products', count(*), max(last_modified) FROM products
),
discovered AS (
    SELECT
        table_name,
        ordinal_position,
        column_name,
        CASE data_type
            WHEN 'BIGINT' THEN 'LongType()'
            WHEN 'INTEGER' THEN 'IntegerType()'
            WHEN 'DOUBLE' THEN 'DoubleType()'
            WHEN 'VARCHAR' THEN 'StringType()'
            WHEN 'TIMESTAMP' THEN 'TimestampNTZType()'
            WHEN 'FLOAT[]' THEN 'ArrayType(FloatType(), True)'
            ELSE replace(data_type, 'DECIMAL', 'DecimalType')
        END AS data_type
    FROM information_schema.columns
)
SELECT
    list_position,
    'metadata_source' AS database_name,
    table_name,
    row_count,
    coalesce(replace(strftime(latest, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''), '2024-02-01T00:00:00') AS last_updated,
    (
        SELECT to_json(coalesce(list(struct_pack(column_name, data_type) ORDER BY ordinal_position, column_name), []))
        FROM discovered c
        WHERE c.table_name = measured.table_name
    )::VARCHAR AS columns_json
FROM measured
