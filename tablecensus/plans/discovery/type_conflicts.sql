-- Columns outside the type family that most columns of their name have.
WITH declared AS (
    SELECT DISTINCT * FROM catalog_columns WHERE table_schema = 'public'
),
typed AS (
    SELECT declared.*, lower(column_name) AS folded_name, coalesce(type_family, 'other') AS type_family
    FROM declared LEFT JOIN type_map USING (data_type)
),
usual AS (
    SELECT
        folded_name,
        type_family AS usual_family,
        count(*) AS usual_count,
        sum(count(*)) OVER (PARTITION BY folded_name)::BIGINT AS name_count
    FROM typed
    GROUP BY folded_name, type_family
    QUALIFY name_count >= 5 AND usual_count > name_count / 2
)
SELECT database_name, table_name, column_name, data_type, type_family, usual_family, usual_count, name_count
FROM typed JOIN usual USING (folded_name)
WHERE type_family <> usual_family
