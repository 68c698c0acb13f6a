-- What is recorded for shipments under each choice of timestamp column.
WITH temporal AS (
    SELECT 'ship_date' AS name, strftime(max(ship_date), '%Y-%m-%d') AS latest FROM shipments
    UNION ALL
    SELECT 'scanned_at', replace(strftime(max(scanned_at), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') FROM shipments
    UNION ALL
    SELECT 'archived_at', replace(strftime(max(archived_at), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') FROM shipments
)
SELECT
    name AS timestamp_column,
    if(latest IS NULL, 'no_value', 'measured') AS outcome,
    (SELECT count(*) FROM shipments) AS row_count,
    coalesce(latest, '2024-02-01T00:00:00') AS last_updated
FROM temporal
UNION ALL
SELECT unnest(['Scanned_At', 'updated_at', 'address.city']), 'missing', count(*), '2024-02-01T00:00:00' FROM shipments
UNION ALL
SELECT unnest(['quantity', 'parcels']), 'rejected', NULL, NULL
