-- The rules that hold before 2024, each tried on every later row of its table.
WITH landed AS (
    SELECT DISTINCT *, exported_at >= TIMESTAMP '2024-01-01' AS is_new FROM landed_rows
),
cells AS (
    SELECT
        *,
        regexp_full_match(cell_text, '-?[0-9]+([.][0-9]+)?') AS is_number,
        count(*) OVER same_value AS occurrences,
        bool_or(NOT is_new) OVER same_value AS is_known
    FROM (SELECT row_id, database_name, table_name, is_new, unnest(cells, recursive := true) FROM landed)
    WHERE cell_text IS NOT NULL
    WINDOW same_value AS (PARTITION BY database_name, table_name, column_name, cell_text)
),
sizes AS (
    SELECT database_name, table_name, count(*) AS table_rows FROM landed WHERE NOT is_new GROUP BY ALL
),
profiles AS (
    SELECT
        database_name, table_name, column_name, table_rows,
        count(*) AS filled, count(DISTINCT cell_text) AS different, bool_and(is_number) AS all_numbers
    FROM cells JOIN sizes USING (database_name, table_name)
    WHERE NOT is_new GROUP BY ALL HAVING count(*) >= 20
),
rules AS (
    SELECT *, 'required' AS rule_name FROM profiles WHERE filled = table_rows
    UNION ALL SELECT *, 'unique' FROM profiles WHERE filled = different
    UNION ALL SELECT *, 'numeric' FROM profiles WHERE all_numbers
    UNION ALL SELECT *, 'known_values' FROM profiles WHERE different <= 10
),
trials AS (
    SELECT
        database_name, table_name, column_name, rule_name, row_id,
        CASE rule_name
            WHEN 'required' THEN cell_text IS NULL
            WHEN 'unique' THEN occurrences > 1
            WHEN 'numeric' THEN NOT is_number
            ELSE NOT is_known
        END AS failed
    FROM rules
    LEFT JOIN (SELECT row_id, database_name, table_name FROM landed WHERE is_new) USING (database_name, table_name)
    LEFT JOIN cells USING (database_name, table_name, column_name, row_id)
)
SELECT
    database_name,
    table_name,
    column_name,
    rule_name,
    count(row_id) AS new_rows,
    count(row_id) FILTER (failed) AS failed_rows,
    min(row_id) FILTER (failed) AS first_row_id
FROM trials GROUP BY ALL
