-- Landed cells that break their declaration, by column and kind of breach.
WITH declared AS (
    SELECT DISTINCT * FROM catalog_columns WHERE table_schema = 'public'
),
landed AS (
    SELECT DISTINCT * FROM landed_rows
),
cells AS (
    SELECT row_id, database_name, table_name, exported_at, unnest(cells, recursive := true) FROM landed
),
checked AS (
    SELECT
        *,
        try_cast(cell_text AS TIMESTAMP) IS NOT NULL AND cell_text NOT LIKE '0000%' AS real_time,
        CASE
            WHEN data_type IN ('smallint', 'integer', 'bigint') THEN regexp_full_match(cell_text, '-?\d+')
            WHEN data_type IN ('numeric', 'real', 'double precision') THEN regexp_full_match(cell_text, '-?\d+(\.\d+)?')
            WHEN data_type = 'boolean' THEN cell_text IN ('true', 'false')
            WHEN data_type = 'date' THEN real_time AND regexp_full_match(cell_text, '\d{4}-\d\d-\d\d')
            WHEN data_type LIKE 'timestamp%' THEN real_time
                AND regexp_full_match(cell_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        END AS fits,
        CASE
            WHEN data_type IS NULL THEN 'undeclared'
            WHEN cell_text IS NULL THEN if(is_nullable = 'NO', 'null_in_required', NULL)
            WHEN length(cell_text) > character_maximum_length THEN 'too_long'
            WHEN NOT fits THEN 'bad_value'
        END AS violation
    FROM cells LEFT JOIN declared USING (database_name, table_name, column_name)
)
SELECT database_name, table_name, column_name, violation, count(*) AS cell_count, min(row_id) AS first_row_id
FROM checked
WHERE violation IS NOT NULL
GROUP BY ALL
