-- Tables whose qualified names are equal but for case.
WITH named AS (
    SELECT DISTINCT
        database_name,
        table_schema,
        table_name,
        database_name || '.' || table_name AS qualified_name,
        lower(qualified_name) AS folded_name
    FROM catalog_columns
)
SELECT
    *,
    count(*) OVER alike AS group_size,
    CASE
        WHEN count(DISTINCT qualified_name) OVER alike > 1 THEN 'case'
        WHEN count(DISTINCT database_name) OVER alike > 1 THEN 'dot'
        ELSE 'schema'
    END AS cause
FROM named
WINDOW alike AS (PARTITION BY folded_name)
QUALIFY group_size > 1
