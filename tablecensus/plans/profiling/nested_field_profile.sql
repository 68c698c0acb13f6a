-- Slots and filled slots of every leaf field of shipments.
WITH parcels AS (
    SELECT unnest(parcels) AS parcel FROM shipments
)
SELECT 'id' AS field_path, 'bigint' AS sql_type, count(*) AS slot_count, count(id) AS filled_count FROM shipments
UNION ALL SELECT 'user_id', 'bigint', count(*), count(user_id) FROM shipments
UNION ALL SELECT 'product_id', 'bigint', count(*), count(product_id) FROM shipments
UNION ALL SELECT 'quantity', 'int', count(*), count(quantity) FROM shipments
UNION ALL SELECT 'weight_kg', 'double', count(*), count(weight_kg) FROM shipments
UNION ALL SELECT 'fragile', 'boolean', count(*), count(fragile) FROM shipments
UNION ALL SELECT 'ship_date', 'date', count(*), count(ship_date) FROM shipments
UNION ALL SELECT 'scanned_at', 'timestamp_ntz', count(*), count(scanned_at) FROM shipments
UNION ALL SELECT 'archived_at', 'timestamp_ntz', count(*), count(archived_at) FROM shipments
UNION ALL SELECT 'address.city', 'string', count(*), count(address.city) FROM shipments
UNION ALL SELECT 'address.postal_code', 'string', count(*), count(address.postal_code) FROM shipments
UNION ALL SELECT 'address.geo.lat', 'double', count(*), count(address.geo.lat) FROM shipments
UNION ALL SELECT 'address.geo.lon', 'double', count(*), count(address.geo.lon) FROM shipments
UNION ALL SELECT 'parcels[].barcode', 'string', count(*), count(parcel.barcode) FROM parcels
UNION ALL SELECT 'parcels[].grams', 'int', count(*), count(parcel.grams) FROM parcels
