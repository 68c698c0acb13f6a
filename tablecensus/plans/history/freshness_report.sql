-- Each table's age at its latest extraction.
WITH newest AS (
    SELECT *
    FROM metadata_history
    QUALIFY row_number() OVER (PARTITION BY database_name, table_name ORDER BY extracted_at DESC, record_id DESC) = 1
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
    FROM newest
)
SELECT
    database_name,
    table_name,
    updated_at,
    floor((epoch_us(extracted_at) - epoch_us(updated_at))::DECIMAL(24, 0) * 0.000001)::BIGINT AS age_seconds,
    coalesce(s.max_age_hours, 24) AS max_age_hours,
    CASE
        WHEN updated_at IS NULL THEN 'unreadable'
        WHEN age_seconds < -3600 THEN 'future'
        WHEN updated_at >= extracted_at THEN 'run_clock'
        WHEN age_seconds > coalesce(s.max_age_hours, 24)::BIGINT * 3600 THEN 'stale'
        ELSE 'fresh'
    END AS status
FROM dated LEFT JOIN source_databases s USING (database_name)
