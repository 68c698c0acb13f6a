-- Gaps between runs that exceed one and a half times the database's median gap.
WITH runs AS (
    SELECT *, lag(extracted_at) OVER in_order AS previous_run, lead(extracted_at) OVER in_order AS next_run
    FROM (SELECT DISTINCT database_name, extracted_at FROM metadata_history)
    WINDOW in_order AS (PARTITION BY database_name ORDER BY extracted_at)
),
gaps AS (
    SELECT
        database_name,
        extracted_at AS gap_start,
        next_run AS gap_end,
        (epoch_us(coalesce(next_run, max(extracted_at) OVER ())) - epoch_us(extracted_at)) // 1000000 AS gap_seconds
    FROM runs
)
SELECT *, median(gap_seconds::DOUBLE) FILTER (gap_end IS NOT NULL) OVER (PARTITION BY database_name) AS usual_seconds
FROM gaps
QUALIFY count(*) OVER (PARTITION BY database_name) >= 4 AND gap_seconds > 1.5 * usual_seconds
