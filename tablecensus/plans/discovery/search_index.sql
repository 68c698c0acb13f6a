-- Every term of every table.
WITH declared AS (
    SELECT DISTINCT * FROM catalog_columns WHERE table_schema = 'public'
),
names AS (
    SELECT database_name, table_name, column_name AS name, false AS of_table FROM declared
    UNION
    SELECT database_name, table_name, table_name, true FROM declared
),
terms AS (
    SELECT DISTINCT * EXCLUDE (piece), lower(piece) AS term
    FROM (
        SELECT
            *,
            unnest(regexp_extract_all(regexp_replace(name, '([a-z])([A-Z])', '\1 \2', 'g'), '[\p{L}\p{Nd}]+')) AS piece
        FROM names
    )
)
SELECT
    term,
    database_name,
    table_name,
    bool_or(of_table) AS in_table_name,
    count_if(NOT of_table)::INT AS column_hits,
    count(*) OVER (PARTITION BY term) AS table_frequency
FROM terms
GROUP BY term, database_name, table_name
