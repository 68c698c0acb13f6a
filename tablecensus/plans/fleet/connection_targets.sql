-- One address per listed database.
SELECT
    w.database_name,
    s.database_name IS NOT NULL AS registered,
    'jdbc:postgresql://' || coalesce(host, 'localhost') || ':' || coalesce(port, 5432) || '/' || w.database_name AS url,
    count(*) AS entry_count,
    count(DISTINCT table_name) AS table_count,
    min(entry_id) AS first_entry_id
FROM work_list w LEFT JOIN source_databases s ON s.database_name = w.database_name
GROUP BY ALL
