"""DuckDB SQL equivalents of the queries over stored datasets."""

from tabsheaf.queries.common_sql import (
    CITIES,
    COUNTRIES,
    LANGUAGE_TAGS,
    LANGUAGES,
    EXCLUDE_METADATA_COLUMNS,
    PAYMENTS,
    STATES,
    WITH_STORE,
    normalize_term_sql,
)

TYPED_VIEW = f"""{WITH_STORE}
select row_no, * {EXCLUDE_METADATA_COLUMNS},
       (list_count(cells) - list_count([payment_id::text, paid_at::text, state, city, postal_code, payee,
        amount::text, planned::text, rate::text, settled::text, tags::text, memo]))::int as n_misfits
from {PAYMENTS}"""

VIEW_KEY_ORDER = f"""{WITH_STORE}
select 'fiscal:payments' as urn, row_no, row_number() over (order by payment_id nulls last, row_no) as sort_no
from {PAYMENTS}
union all
select 'geo:city_codes', row_no, row_number() over (order by state nulls last, lexlabel nulls last, row_no)
from {CITIES}
union all
select 'ref:language_tags', row_no, row_no from {LANGUAGE_TAGS}"""

DATASET_JOIN = f"""{WITH_STORE}
select tags.* {EXCLUDE_METADATA_COLUMNS}, official_name_en
from {LANGUAGE_TAGS} tags join {COUNTRIES} countries on territory = iso3166_1_alpha_2"""

DATASET_JOIN_MULTI = f"""{WITH_STORE}
select lang, defs, english[:30] as lang_name, official_name_en as country_name,
       rank() over (order by lang nulls last) as sort_rank
from {LANGUAGE_TAGS} tags join {COUNTRIES} countries on territory = iso3166_1_alpha_2
join {LANGUAGES} languages on langtype = alpha2
order by sort_rank"""

SQL_OVER_DATASETS = f"""{WITH_STORE}
select {normalize_term_sql("name")} as state_term, year(paid_at)::int as paid_year, count(*) as n_payments,
       sum(amount) as total_amount, 100 * count(*) / (select count(*) from {PAYMENTS}) as row_percent
from {PAYMENTS} payments join {STATES} states on state = subdivision group by 1, 2"""

DATASET_SELECT = f"""{WITH_STORE}
select if(urn = 'fiscal:budget', 'by_urn', 'by_name') as lookup, chunk_id, pos, dataset_id, row_json
from unpacked where urn in ('fiscal:budget', 'census:age_counts')"""

ROWS_EXPLODE = f"""{WITH_STORE}
select chunk_id, pos, dataset_id, row_json, false as is_error from unpacked where layout = 'tab-aoa'
union all
select chunk_id, 0, dataset_id, '{{"ERROR":"JTD ' || layout || ' IS UNKNOWN OR UNDER CONSTRUCTION."}}', true
from dataset_chunks join dataset_meta using (dataset_id) where layout != 'tab-aoa'"""

ROWS_WITH_HEADER = f"""{WITH_STORE}
select dataset_id, row_no, row_json from stored_rows where len(field_names) > 0
union all
select dataset_id, 0, to_json(field_names)::varchar from datasets where len(fields) > 0"""

# Serialize a row of `stored_rows` as a compact JSON object.
ROW_AS_OBJECT = """'{' || array_to_string([
    to_json(name) || ':' || coalesce(raw_cells[-list_position(list_reverse(field_names), name)], 'null')
    for name in list_sort(list_distinct(field_names))], ',') || '}'"""

ROWS_AS_OBJECTS = f"""{WITH_STORE}
select chunk_id, pos, dataset_id, {ROW_AS_OBJECT} as row_json from stored_rows where len(field_names) > 0"""

ROWS_PACK = f"""{WITH_STORE}
select dataset_id, (row_no + 999) // 1000 as pack_no, count(*)::int as n_rows,
       '[' || string_agg(row_json, ',' order by row_no) || ']' as doc
from stored_rows group by all"""

ROWS_WITH_METADATA = """
select chunk_id, dataset_id, urn, layout, is_canonic, ns_name, ns_id, dft_lang, is_distrib, j
from dataset_chunks join dataset_meta using (dataset_id) join dataset_ns using (ns_name)"""

WITH_KEYS = f"""{WITH_STORE}, keys as (
    select chunk_id, pos, dataset_id, row_no, [cells[i] for i in key_positions] as key_cells
    from stored_rows join keyed_datasets using (dataset_id) where key_names is not null
)"""

COMPOSITE_KEY = f"""{WITH_KEYS}
select chunk_id, pos, dataset_id,
       if(list_count(key_cells) = len(key_cells), array_to_string(key_cells, ';'), null) as key_text
from keys"""

CANONIC_UNION = f"""{WITH_STORE}, claims as (
    select distinct dataset_id, field_types, unnest([urn, sametypes_as]) as canonic_urn from datasets
)
select canonic_urn, chunk_id, pos, r.urn as member_urn, cells
from claims c join stored_rows r using (dataset_id)
join datasets head on head.urn = canonic_urn and head.field_types = c.field_types
where head.is_canonic and len(head.fields) > 0"""
