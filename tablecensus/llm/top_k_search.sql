-- Every query is scored against every other vector.
with vectors as (
    select vec_id, [floor(256 * x::double) for x in embedding] as steps
    from embeddings
    where embedding is not null and len([x for x in embedding if x is null or not isfinite(x)]) = 0
),
scored as (
    select query.vec_id as query_id, other.vec_id, list_dot_product(query.steps, other.steps)::bigint as score
    from vectors query join vectors other on query.vec_id <> other.vec_id
    where query.vec_id % 50 = 0
)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank, vec_id, score
from scored
qualify rank <= 5
