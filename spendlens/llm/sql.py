"""Reference DuckDB SQL defining the expected results of some queries. Expects views named after the input tables."""

NEAREST_EMBEDDINGS = """
with vectors as (
    select vec_id, [floor(64 * x::double)::bigint for x in embedding] as vector
    from embeddings
    where embedding is not null and len([x for x in embedding if x is null or not isfinite(x)]) = 0
), scores as (
    select query.vec_id as query_id, other.vec_id,
        list_inner_product(query.vector::double[], other.vector::double[])::bigint as score
    from vectors query join vectors other on query.vec_id != other.vec_id
    where query.vec_id % 20 = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scores
qualify rank <= 20
"""

REPEATED_PASSAGES = r"""
with words as (
    select doc_id, unnest(words) as word, unnest(range(len(words))) as place
    from (select doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') as words from documents)
), windows as (
    select *, case when count(*) over ahead = 35 then string_agg(word, ' ') over ahead end as passage
    from words
    window ahead as (partition by doc_id order by place rows between current row and 34 following)
), judged as (
    select doc_id, word, place, count(passage) over (partition by passage) > 1 as recurs from windows
), covered as (
    select *, bool_or(recurs) over (partition by doc_id order by place rows 34 preceding) as removed from judged
)
select doc_id, count(word) as n_words, count(word) filter (removed) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from documents left join covered using (doc_id)
group by doc_id
"""
