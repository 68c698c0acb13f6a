-- The twenty best tables for each of the example searches.
WITH declared AS (
    SELECT DISTINCT * FROM catalog_columns WHERE table_schema = 'public'
),
names AS (
    SELECT database_name, table_name, column_name AS name, false AS of_table FROM declared
    UNION
    SELECT database_name, table_name, table_name, true FROM declared
),
terms AS (
    SELECT DISTINCT * EXCLUDE (piece), lower(piece) AS term
    FROM (
        SELECT
            *,
            unnest(regexp_extract_all(regexp_replace(name, '([a-z])([A-Z])', '\1 \2', 'g'), '[\p{L}\p{Nd}]+')) AS piece
        FROM names
    )
),
newest AS (
    SELECT *
    FROM metadata_history
    QUALIFY row_number() OVER (PARTITION BY database_name, table_name ORDER BY extracted_at DESC, record_id DESC) = 1
),
words AS (
    SELECT search_text, unnest(string_split(search_text, ' ')) AS word
    FROM unnest(['invoice amount', 'contact email phone', 'payment status updated', 'unit price']) t(search_text)
),
hits AS (
    SELECT search_text, word, database_name, table_name, max(if(of_table, 3, 1)) AS points
    FROM terms JOIN words ON starts_with(term, word)
    GROUP BY ALL
)
SELECT
    search_text,
    row_number() OVER (
        PARTITION BY search_text ORDER BY sum(points) DESC, row_count DESC NULLS LAST, database_name, table_name
    )::INT AS result_rank,
    database_name,
    table_name,
    sum(points)::INT AS score,
    row_count
FROM hits LEFT JOIN newest USING (database_name, table_name)
GROUP BY search_text, database_name, table_name, row_count
QUALIFY result_rank <= 20
