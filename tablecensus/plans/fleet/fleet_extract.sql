-- The record of every extractable work list entry, with Spark type names.
WITH declared AS (
    SELECT DISTINCT * FROM catalog_columns WHERE table_schema = 'public'
),
landed AS (
    SELECT DISTINCT * FROM landed_rows
),
cells AS (
    SELECT row_id, database_name, table_name, exported_at, unnest(cells, recursive := true) FROM landed
),
times AS (
    SELECT *, try_cast(cell_text AS TIMESTAMP) AS moment
    FROM cells
    WHERE regexp_full_match(cell_text, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
      AND cell_text NOT LIKE '0000%'
),
sizes AS (
    SELECT database_name, table_name, count(*) AS row_count FROM landed GROUP BY ALL
),
latest_times AS (
    SELECT database_name, table_name, column_name AS timestamp_column, max(moment) AS latest FROM times GROUP BY ALL
),
mapped AS (
    SELECT declared.* REPLACE (
        CASE
            WHEN data_type = 'numeric' AND numeric_precision IS NOT NULL AND numeric_scale IS NOT NULL
                THEN 'DecimalType(' || numeric_precision || ',' || numeric_scale || ')'
            ELSE coalesce(spark_type, 'StringType()')
        END AS data_type
    )
    FROM declared LEFT JOIN type_map USING (data_type)
),
layouts AS (
    SELECT
        database_name,
        table_name,
        to_json(list(struct_pack(column_name, data_type) ORDER BY ordinal_position, column_name))::VARCHAR
            AS columns_json
    FROM mapped
    GROUP BY ALL
),
entries AS (
    SELECT
        entry_id,
        database_name,
        table_name,
        data_type = 'date' OR data_type LIKE 'timestamp%' AS temporal,
        coalesce(row_count, 0) AS row_count,
        CASE
            WHEN data_type IS NULL OR latest IS NULL THEN '2024-02-01T00:00:00'
            WHEN data_type = 'date' THEN strftime(latest, '%Y-%m-%d')
            ELSE replace(strftime(latest, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
        END AS last_updated,
        columns_json
    FROM work_list
    LEFT JOIN layouts USING (database_name, table_name)
    LEFT JOIN sizes USING (database_name, table_name)
    LEFT JOIN latest_times USING (database_name, table_name, timestamp_column)
    LEFT JOIN (SELECT *, column_name AS timestamp_column FROM declared)
        USING (database_name, table_name, timestamp_column)
)
SELECT * EXCLUDE (temporal) FROM entries WHERE columns_json IS NOT NULL AND temporal IS NOT false
