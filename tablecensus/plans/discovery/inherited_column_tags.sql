-- The commonest tag among an untagged column's namesakes in tables of the same layout.
WITH declared AS (
    SELECT DISTINCT * FROM catalog_columns WHERE table_schema = 'public'
),
layouts AS (
    SELECT database_name, table_name, list([column_name, data_type] ORDER BY ordinal_position, column_name) AS layout
    FROM declared
    GROUP BY ALL
),
newest AS (
    SELECT * FROM column_tags
    QUALIFY row_number() OVER (
        PARTITION BY database_name, table_name, column_name ORDER BY tagged_at DESC, tag_id DESC
    ) = 1
),
described AS (
    SELECT database_name, table_name, column_name, layout, tag
    FROM declared
    JOIN layouts USING (database_name, table_name)
    LEFT JOIN newest USING (database_name, table_name, column_name)
)
SELECT
    heir.database_name,
    heir.table_name,
    column_name,
    giver.tag,
    count(*) AS votes,
    (sum(count(*)) OVER one_column)::BIGINT AS voters
FROM described heir JOIN described giver USING (layout, column_name)
WHERE heir.tag IS NULL AND giver.tag IS NOT NULL
GROUP BY heir.database_name, heir.table_name, column_name, giver.tag
WINDOW one_column AS (PARTITION BY heir.database_name, heir.table_name, column_name)
QUALIFY row_number() OVER (one_column ORDER BY count(*) DESC, giver.tag) = 1
