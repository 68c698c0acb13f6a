-- Every pair of documents with a common shingle is compared, and links are followed until nothing new is reached.
with recursive
split as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
),
shingles as (
    select distinct doc_id, unnest([
        array_to_string(words[first:first + 4], ' ') for first in generate_series(1, greatest(len(words) - 4, 1))
    ]) as shingle
    from split
    where len(words) > 0
),
sizes as (
    select doc_id, count(shingle) as n_shingles from split left join shingles using (doc_id) group by doc_id
),
common as (
    select one.doc_id, other.doc_id as partner, count(*) as n_common
    from shingles one join shingles other on one.shingle = other.shingle and one.doc_id <> other.doc_id
    group by all
),
links as (
    select common.doc_id, partner
    from common join sizes one on one.doc_id = common.doc_id join sizes other on other.doc_id = partner
    where 100 * n_common >= 75 * (one.n_shingles + other.n_shingles - n_common)
),
reached(doc_id, member) as (
    select doc_id, doc_id from sizes
    union
    select reached.doc_id, partner from reached join links on links.doc_id = member
)
select
    doc_id,
    n_shingles,
    (select min(member) from reached where reached.doc_id = sizes.doc_id) as component_id,
    (select count(*) from links where links.doc_id = sizes.doc_id) as n_links
from sizes
