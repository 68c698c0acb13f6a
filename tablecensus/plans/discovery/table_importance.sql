-- PageRank within each database after twenty iterations.
WITH RECURSIVE declared AS (
    SELECT DISTINCT * FROM catalog_columns WHERE table_schema = 'public'
),
tables AS (
    SELECT DISTINCT database_name, table_name FROM declared
),
links AS (
    SELECT DISTINCT d.database_name, d.table_name AS source, t.table_name AS target
    FROM declared d
    JOIN tables t ON t.database_name = d.database_name AND t.table_name <> d.table_name
    WHERE ends_with(d.column_name, '_id') AND d.column_name <> '_id'
      AND t.table_name IN (d.column_name[:-4], d.column_name[:-4] || 's')
),
nodes AS (
    SELECT
        *,
        (SELECT count(*) FROM links l WHERE l.database_name = t.database_name AND target = table_name)::INT AS in_links,
        (SELECT count(*) FROM links l WHERE l.database_name = t.database_name AND source = table_name)::INT
            AS out_links,
        count(*) OVER (PARTITION BY database_name) AS size
    FROM tables t
),
-- What part of its score each table gives to each table of its database.
shares AS (
    SELECT
        a.database_name,
        a.table_name,
        b.table_name AS receiver,
        a.size,
        CASE WHEN a.out_links = 0 THEN 1 / a.size WHEN l.source IS NULL THEN 0 ELSE 1 / a.out_links END AS part
    FROM nodes a
    JOIN nodes b USING (database_name)
    LEFT JOIN links l ON l.database_name = a.database_name AND l.source = a.table_name AND l.target = b.table_name
),
scores AS (
    SELECT database_name, table_name, 0 AS iteration, 1 / size AS importance FROM nodes
    UNION ALL
    SELECT database_name, receiver, iteration + 1, 0.15::DOUBLE / size + 0.85 * sum(importance * part)
    FROM scores JOIN shares USING (database_name, table_name)
    WHERE iteration < 20
    GROUP BY database_name, receiver, iteration, size
)
SELECT database_name, table_name, in_links, out_links, importance
FROM nodes JOIN scores USING (database_name, table_name)
WHERE iteration = 20
