"""DuckDB reference queries for the results that can be expressed in plain SQL. Input tables are referenced by name."""

NEAREST_EMBEDDINGS = """
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) as vector
    from embeddings
    where len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored as (
    select asked.vec_id as query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::bigint as score
    from vectors as asked join vectors as other on asked.vec_id <> other.vec_id
    where asked.vec_id % 50 = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scored
qualify rank <= 5
"""

ARCHIVED_PAGES = """
with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes, sha256(coalesce(html, '')) as payload_digest
    from pages
),
referring as (
    select *,
        case when payload_bytes >= 100 then nullif(min(page_id) over (partition by payload_digest), page_id) end
            as refers_to
    from payloads
)
select page_id, payload_bytes, payload_digest, if(refers_to is null, 'response', 'revisit') as record_type, refers_to
from referring
"""

BENCHMARK_CONTAMINATION = r"""
with texts as (
    select true as is_item, item_id as id, text from benchmark
    union all
    select false, doc_id, text from documents
),
split as (
    select is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) as words
    from texts
),
widths as (select distinct least(len(words), 10) as width from split where is_item and len(words) > 0),
phrases as (
    select is_item, id, width, unnest(
        list_transform(
            range(1, len(words) - width + 2),
            lambda place: {'start': place, 'phrase': array_to_string(words[place:place + width - 1], ' ')}
        ),
        recursive := true
    )
    from split join widths on not is_item or width = least(len(words), 10)
),
hit_words as (
    select found.id, wanted.id::varchar as item_id, unnest(range(found.start, found.start + found.width)) as word
    from phrases as found join phrases as wanted using (phrase)
    where wanted.is_item and not found.is_item
),
hits as (
    select id, count(distinct word) as n_hit, list_sort(list(distinct item_id)) as item_ids from hit_words group by id
)
select id as doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(len(item_ids), 0) as n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) as items_sha256, n_hit is not null as contaminated
from split left join hits using (id)
where not is_item
"""
