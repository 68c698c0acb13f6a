-- The records of all warehouse tables.
WITH measured AS (
    SELECT 1 AS list_position, 'region' AS table_name, count(*) AS row_count, NULL::TIMESTAMP AS latest FROM region
    UNION ALL SELECT 2, 'nation', count(*), NULL::TIMESTAMP FROM nation
    UNION ALL SELECT 3, 'customer', count(*), NULL::TIMESTAMP FROM customer
    UNION ALL SELECT 4, 'supplier', count(*), NULL::TIMESTAMP FROM supplier
    UNION ALL SELECT 5, 'part', count(*), NULL::TIMESTAMP FROM part
    UNION ALL SELECT 6, 'orders', count(*), max(o_orderdate) FROM orders
    UNION ALL SELECT 7, 'lineitem', count(*), max(l_shipdate) FROM lineitem
    UNION ALL SELECT 8, 'events', count(*), max(ts) FROM events
    UNION ALL SELECT 9, 'documents', count(*), NULL::TIMESTAMP FROM documents
    UNION ALL SELECT 10, 'embeddings', count(*), NULL::TIMESTAMP FROM embeddings
    UNION ALL SELECT 11, 'pages', count(*), NULL::TIMESTAMP FROM pages
    UNION ALL SELECT 12, 'benchmark', count(*), NULL::TIMESTAMP FROM benchmark
    UNION ALL SELECT 13, 'labels', count(*), NULL::TIMESTAMP FROM labels
    UNION ALL SELECT 14, 'conversations', count(*), NULL::TIMESTAMP FROM conversations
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
