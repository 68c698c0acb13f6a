-- The daily volumes once all rows have arrived.
SELECT
    database_name,
    exported_at::DATE AS export_date,
    sum(deliveries)::BIGINT AS delivery_count,
    count(*) AS row_count,
    count(DISTINCT table_name) AS table_count,
    sum(len(cells))::BIGINT AS cell_count
FROM (SELECT *, count(*) AS deliveries FROM landed_rows GROUP BY ALL)
GROUP BY ALL
