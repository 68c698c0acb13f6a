-- Text columns in which nine of ten values fit a narrower type.
WITH declared AS (
    SELECT DISTINCT * FROM catalog_columns WHERE table_schema = 'public'
),
landed AS (
    SELECT DISTINCT * FROM landed_rows
),
cells AS (
    SELECT row_id, database_name, table_name, exported_at, unnest(cells, recursive := true) FROM landed
),
texts AS (
    SELECT *, try_cast(cell_text AS TIMESTAMP) IS NOT NULL AND cell_text NOT LIKE '0000%' AS real_time
    FROM cells JOIN declared USING (database_name, table_name, column_name)
    WHERE data_type IN ('text', 'character varying', 'character') AND cell_text <> ''
),
counted AS (
    SELECT
        database_name,
        table_name,
        column_name,
        count(*) AS value_count,
        [
            count_if(cell_text IN ('true', 'false')),
            count_if(regexp_full_match(cell_text, '-?\d+')),
            count_if(regexp_full_match(cell_text, '-?\d+(\.\d+)?')),
            count_if(real_time AND regexp_full_match(cell_text, '\d{4}-\d\d-\d\d')),
            count_if(
                real_time
                AND regexp_full_match(cell_text, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
            )
        ] AS fitting
    FROM texts
    GROUP BY ALL
)
SELECT
    database_name,
    table_name,
    column_name,
    ['boolean', 'integer', 'number', 'date', 'timestamp'][choice] AS inferred_type,
    value_count,
    fitting[choice]::BIGINT AS fitting_count
FROM (SELECT *, list_position([10 * n >= 9 * value_count FOR n IN fitting], true) AS choice FROM counted)
WHERE choice IS NOT NULL AND value_count >= 10
