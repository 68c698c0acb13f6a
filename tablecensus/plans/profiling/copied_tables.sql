-- Tables whose sorted lists of row contents are equal.
WITH delivered AS (
    SELECT DISTINCT * FROM landed_rows UNION ALL SELECT DISTINCT * FROM replica_rows
),
contents AS (
    SELECT database_name, table_name, list_sort(list(to_json(list_sort(cells))::VARCHAR)) AS content
    FROM delivered GROUP BY ALL
),
families AS (
    SELECT
        content,
        min({'database_name': database_name, 'table_name': table_name}) AS leader,
        count(*) AS group_size,
        count(DISTINCT database_name) AS database_count
    FROM contents GROUP BY content HAVING count(*) > 1
)
SELECT
    contents.database_name,
    contents.table_name,
    leader.database_name AS leader_database,
    leader.table_name AS leader_table,
    group_size,
    database_count,
    len(content) AS row_count
FROM contents JOIN families USING (content)
