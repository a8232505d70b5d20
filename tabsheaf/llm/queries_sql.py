"""Brute-force DuckDB implementations of the training-data queries that can be expressed in SQL."""

NEAR_DUPLICATE_COMPONENTS = r"""
with recursive worded as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
), shingles as (
    select distinct doc_id, unnest(
        list_transform(range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' '))
    ) as shingle
    from worded
    where len(words) > 0
), sizes as (
    select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id) group by doc_id
), shared as (
    select x.doc_id as a, y.doc_id as b, count(*) as n from shingles x join shingles y using (shingle) group by a, b
), links as (
    select a, b
    from shared join sizes x on x.doc_id = a join sizes y on y.doc_id = b
    where 100 * n >= 90 * (x.n_shingles + y.n_shingles - n)
), reached(doc_id, other) as (
    select doc_id, doc_id from documents
    union
    select doc_id, b from reached join links on a = other
)
select doc_id, n_shingles, min(other) as component_id from sizes join reached using (doc_id) group by all
"""

NEAREST_EMBEDDINGS = """
with components as (
    select vec_id, generate_subscripts(embedding, 1) as place, floor(1024 * unnest(embedding)::double)::bigint as x
    from embeddings
    where len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores as (
    select q.vec_id as query_id, v.vec_id, sum(q.x * v.x)::bigint as score
    from components q join components v using (place)
    where q.vec_id % 100 = 0 and v.vec_id != q.vec_id
    group by all
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scores
qualify rank <= 10
"""
