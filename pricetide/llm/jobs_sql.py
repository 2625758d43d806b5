"""Straightforward DuckDB reference queries that define the expected output of some of the jobs."""

EXACT_DUPLICATES = """
with normalized as (
    select doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
    from documents
)
select doc_id, max(doc_id) over same as keep_id, count(*) over same as group_size,
    doc_id = max(doc_id) over same as kept, sha256(text) as text_sha256
from normalized
window same as (partition by text)
"""

NEAREST_VECTORS = """
with vectors as (
    select vec_id, [floor(256 * x::double) for x in embedding] as vector
    from embeddings
    where len([x for x in embedding if isfinite(x)]) = len(embedding)
), scores as (
    select query.vec_id as query_id, other.vec_id, list_inner_product(query.vector, other.vector)::bigint as score
    from vectors query join vectors other on query.vec_id <> other.vec_id
    where query.vec_id % 50 = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scores
qualify rank <= 5
"""

REPEATED_PASSAGES = r"""
with split as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words from documents
), words as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split
), windows as (
    select *, case when count(*) over ahead = 35 then string_agg(word, ' ') over ahead end as passage
    from words
    window ahead as (partition by doc_id order by place rows between current row and 34 following)
), repeats as (
    select doc_id, place, word, count(passage) over (partition by passage) > 1 as is_repeat from windows
), covered as (
    select *, bool_or(is_repeat) over (partition by doc_id order by place rows 34 preceding) as is_removed from repeats
)
select doc_id, count(word) as n_words, count(word) filter (is_removed) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not is_removed), '')) as kept_sha256
from documents left join covered using (doc_id)
group by doc_id
"""
