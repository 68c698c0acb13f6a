-- Shortest paths between tables, one link at a time.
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
paths(database_name, from_table, to_table, hops, first_step) USING KEY (database_name, from_table, to_table) AS (
    SELECT database_name, source, target, 1, target FROM links
    UNION ALL
    SELECT p.database_name, p.from_table, l.target, p.hops + 1, min(p.first_step)
    FROM paths p
    JOIN links l ON l.database_name = p.database_name AND l.source = p.to_table AND l.target <> p.from_table
    ANTI JOIN recurring.paths known
        ON known.database_name = p.database_name AND known.from_table = p.from_table AND known.to_table = l.target
    GROUP BY ALL
)
SELECT * FROM paths
