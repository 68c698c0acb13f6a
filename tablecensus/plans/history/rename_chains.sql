-- Renames, each followed to the table's final name.
WITH RECURSIVE run_tables AS (
    SELECT *
    FROM metadata_history
    QUALIFY row_number() OVER (PARTITION BY database_name, table_name, extracted_at ORDER BY record_id DESC) = 1
),
runs AS (
    SELECT *, lag(extracted_at) OVER in_order AS previous_run, lead(extracted_at) OVER in_order AS next_run
    FROM (SELECT DISTINCT database_name, extracted_at FROM metadata_history)
    WINDOW in_order AS (PARTITION BY database_name ORDER BY extracted_at)
),
entering AS (
    SELECT t.*
    FROM run_tables t JOIN runs USING (database_name, extracted_at)
    WHERE previous_run IS NOT NULL AND NOT EXISTS (
        FROM run_tables o
        WHERE o.database_name = t.database_name AND o.table_name = t.table_name AND o.extracted_at = previous_run
    )
),
leaving AS (
    SELECT t.* REPLACE (next_run AS extracted_at)
    FROM run_tables t JOIN runs USING (database_name, extracted_at)
    WHERE next_run IS NOT NULL AND NOT EXISTS (
        FROM run_tables o
        WHERE o.database_name = t.database_name AND o.table_name = t.table_name AND o.extracted_at = next_run
    )
),
renames AS (
    SELECT database_name, min(l.table_name) AS old_name, extracted_at AS renamed_at, min(e.table_name) AS new_name
    FROM (SELECT *, [entry.column_name FOR entry IN leaving.columns] AS names FROM leaving) l
    JOIN (SELECT *, [entry.column_name FOR entry IN entering.columns] AS names FROM entering) e
        USING (database_name, extracted_at, names)
    GROUP BY database_name, extracted_at, names
    HAVING count(*) = 1
),
followed AS (
    SELECT *, new_name AS final_name, 0 AS later_renames, renamed_at AS reached_at FROM renames
    UNION ALL
    SELECT
        f.database_name,
        f.old_name,
        f.renamed_at,
        f.new_name,
        arg_min(r.new_name, r.renamed_at),
        f.later_renames + 1,
        min(r.renamed_at)
    FROM followed f
    JOIN renames r ON r.database_name = f.database_name AND r.old_name = f.final_name AND r.renamed_at > f.reached_at
    GROUP BY ALL
)
SELECT * EXCLUDE (reached_at)
FROM followed
QUALIFY later_renames = max(later_renames) OVER (PARTITION BY database_name, old_name, renamed_at)
