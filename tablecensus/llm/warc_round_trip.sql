-- What the archives must say about each page, computed from the pages alone.
with digested as (
    select
        page_id,
        strlen(coalesce(html, '')) as payload_bytes,
        unhex(sha1(coalesce(html, '')))::bit::varchar as bits,
        min(page_id) over (partition by coalesce(html, '')) as original_id
    from pages
)
select
    page_id,
    payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[first:first + 4])::int + 1] for first in range(1, 160, 5)], ''
    ) as payload_digest,
    if(page_id = original_id, 'response', 'revisit') as record_type,
    nullif(original_id, page_id) as refers_to,
    3 as n_records
from digested
