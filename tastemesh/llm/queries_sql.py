"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS_SQL = r"""
with normalised as (
    select doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') as text
    from documents
)
select doc_id, min(doc_id) over equal as keep_id, count(*) over equal as group_size,
    doc_id = min(doc_id) over equal as kept, sha256(text) as text_sha256
from normalised
window equal as (partition by text)
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
with recursive split as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) as words
    from documents
), placed as (
    select doc_id, len(words) as word_count, unnest(words) as word,
        generate_subscripts(words, 1) as place
    from split
), shingles as materialized (
    select distinct doc_id, concat_ws(
        ' ', word, lead(word, 1) over text, lead(word, 2) over text, lead(word, 3) over text
    ) as shingle
    from placed
    window text as (partition by doc_id order by place)
    qualify place <= greatest(word_count - 3, 1)
), sizes as (
    select doc_id, count(shingle) as n_shingles
    from documents left join shingles using (doc_id) group by doc_id
), common as (
    select a.doc_id as here, b.doc_id as there, count(*) as shared
    from shingles a join shingles b using (shingle) group by all
), links as materialized (
    select here, there
    from common join sizes a on a.doc_id = here join sizes b on b.doc_id = there
    where 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, other) as (
    select doc_id, doc_id from documents
    union
    select doc_id, there from reached join links on other = here
)
select doc_id, n_shingles, min(other) as component_id, count(*) as component_size,
    doc_id = min(other) as kept
from reached join sizes using (doc_id) group by doc_id, n_shingles
"""

BENCHMARK_OVERLAPS_SQL = r"""
with texts as (
    select true as is_item, item_id as id, row_number() over () as row_no, text from benchmark
    union all
    select false, doc_id, row_number() over (), text from documents
), split as materialized (
    select is_item, id, row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) as words
    from texts
), placed as (
    select is_item, id, row_no, len(words) as word_count, unnest(words) as word,
        generate_subscripts(words, 1) as place
    from split
), runs as materialized (
    select *, list(word) over (
        partition by is_item, row_no order by place rows between current row and 9 following
    ) as run
    from placed
), windows as materialized (
    select distinct id as item_id, len(run) as width, array_to_string(run, ' ') as phrase
    from runs where is_item and (len(run) = 10 or place = 1)
), tried as (
    select row_no, place, width, array_to_string(run[1:width], ' ') as phrase
    from runs, (select distinct width from windows) where not is_item and len(run) >= width
), hits as (
    select row_no, item_id, unnest(range(place, place + width)) as hit
    from tried join windows using (width, phrase)
), totals as (
    select row_no, count(distinct hit) as n_hit, count(distinct item_id) as n_items,
        array_to_string(list_sort(list_distinct(list(item_id::varchar))), ',') as items
    from hits group by row_no
), stretches as (
    select row_no, min(hit) - 1 as first, max(hit) as last
    from (
        select *, hit - row_number() over (partition by row_no order by hit) as stretch
        from (select distinct row_no, hit from hits)
    )
    group by row_no, stretch
), spans as (
    select row_no, string_agg(first || ':' || last, ',' order by first) as word_spans
    from stretches group by row_no
)
select id as doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit,
    coalesce(n_items, 0) as n_items, sha256(coalesce(items, '')) as items_sha256,
    n_hit is not null as contaminated, coalesce(word_spans, '') as word_spans
from split left join totals using (row_no) left join spans using (row_no)
where not is_item
"""

STRONGEST_COLLOCATIONS_SQL = r"""
with pieces as (
    select coalesce(lang, 'und') as lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )) as piece
    from documents
), split as materialized (
    select lang, regexp_extract_all(piece, '[^\x20\x09]+') as words from pieces
), totals as (
    select lang, sum(len(words))::bigint as n from split group by lang
), frequent as materialized (
    select lang, array_to_string(words[place:place + width - 1], ' ') as phrase, width,
        count(*) as f
    from (select *, generate_subscripts(words, 1) as place from split), range(1, 6) widths(width)
    where place + width - 1 <= len(words)
    group by all having f >= 100
), cuts as (
    select lang, phrase, f as a, string_split(phrase, ' ') as words, unnest(range(1, width)) as k
    from frequent
), scored as (
    select cuts.lang, cuts.phrase, a, head.f as l, tail.f as r, n,
        (1000::hugeint * a * n // (head.f::hugeint * tail.f))::bigint as score
    from cuts
    join totals using (lang)
    join frequent head on head.lang = cuts.lang and head.phrase = array_to_string(words[:k], ' ')
    join frequent tail
        on tail.lang = cuts.lang and tail.phrase = array_to_string(words[k + 1:], ' ')
    where not exists (
        from frequent longer
        where longer.lang = cuts.lang and longer.f >= a and longer.phrase != cuts.phrase
            and contains(' ' || longer.phrase || ' ', ' ' || cuts.phrase || ' ')
    )
    qualify row_number() over (partition by cuts.lang, cuts.phrase order by score, k) = 1
)
select lang, row_number() over (partition by lang order by score desc, a desc, phrase) as rank,
    phrase, a, l, r, n, score
from scored qualify rank <= 2000
"""
