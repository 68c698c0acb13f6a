-- Nulls, distinct values and extremes of every column of users and products.
SELECT
    'users' AS table_name, 'id' AS column_name,
    count(*) AS row_count, count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_count,
    min(id)::VARCHAR AS min_value, max(id)::VARCHAR AS max_value
FROM users
UNION ALL
SELECT
    'users', 'name',
    count(*), count(*) - count(name), count(DISTINCT name),
    min(name)::VARCHAR, max(name)::VARCHAR
FROM users
UNION ALL
SELECT
    'users', 'email',
    count(*), count(*) - count(email), count(DISTINCT email),
    min(email)::VARCHAR, max(email)::VARCHAR
FROM users
UNION ALL
SELECT
    'users', 'created_at',
    count(*), count(*) - count(created_at), count(DISTINCT created_at),
    replace(strftime(min(created_at), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''),
    replace(strftime(max(created_at), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
FROM users
UNION ALL
SELECT
    'products', 'id',
    count(*), count(*) - count(id), count(DISTINCT id),
    min(id)::VARCHAR, max(id)::VARCHAR
FROM products
UNION ALL
SELECT
    'products', 'item_name',
    count(*), count(*) - count(item_name), count(DISTINCT item_name),
    min(item_name)::VARCHAR, max(item_name)::VARCHAR
FROM products
UNION ALL
SELECT
    'products', 'price',
    count(*), count(*) - count(price), count(DISTINCT price),
    min(price)::VARCHAR, max(price)::VARCHAR
FROM products
UNION ALL
SELECT
    'products', 'category',
    count(*), count(*) - count(category), count(DISTINCT category),
    min(category)::VARCHAR, max(category)::VARCHAR
FROM products
UNION ALL
SELECT
    'products', 'last_modified',
    count(*), count(*) - count(last_modified), count(DISTINCT last_modified),
    replace(strftime(min(last_modified), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''),
    replace(strftime(max(last_modified), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
FROM products
