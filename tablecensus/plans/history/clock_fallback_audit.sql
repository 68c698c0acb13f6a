-- Tables whose last change lies within the hour after a run's start.
WITH records AS (
    SELECT DISTINCT * FROM metadata_history
),
dated AS (
    SELECT
        *,
        CASE
            WHEN last_updated LIKE '0000%' THEN NULL
            WHEN regexp_full_match(last_updated, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
                THEN try_cast(last_updated AS TIMESTAMP)
            WHEN regexp_full_match(last_updated[:-7], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
             AND regexp_full_match(last_updated[-6:], '[+-]([01]\d|2[0-3]):[0-5]\d')
                THEN try_cast(last_updated[:-7] AS TIMESTAMP) - to_minutes(
                    if(last_updated[-6] = '-', -1, 1)
                    * (60 * try_cast(last_updated[-5:-4] AS INT) + try_cast(last_updated[-2:] AS INT))
                )
        END AS updated_at
    FROM records
)
SELECT
    database_name,
    table_name,
    count(*) AS record_count,
    count(*) FILTER (clocked) AS clocked_count,
    min(extracted_at) FILTER (clocked) AS first_clocked_at,
    max(extracted_at) FILTER (clocked) AS last_clocked_at,
    CASE
        WHEN bool_and(row_count = 0) FILTER (clocked) THEN 'empty_table'
        WHEN clocked_count = record_count THEN 'no_time_column'
        ELSE 'intermittent'
    END AS likely_cause
FROM (SELECT *, updated_at BETWEEN extracted_at AND extracted_at + INTERVAL 1 HOUR AS clocked FROM dated)
GROUP BY database_name, table_name
HAVING clocked_count > 0
