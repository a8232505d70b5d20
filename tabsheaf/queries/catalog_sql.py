"""DuckDB reference SQL for the catalog queries."""

from tabsheaf.queries.common_sql import WITH_STORE

WITH_SUMMARY = f"""{WITH_STORE}, summary as (
    select dataset_id, urn, array_to_string(key_names, '/') as pkey, descriptor->>'lang' as lang, layout,
           if(json_type(descriptor, '$.schema.fields') = 'ARRAY', len(fields), null)::int as n_cols,
           coalesce(n_rows, 0) as n_rows
    from datasets left join (select dataset_id, count(*) as n_rows from unpacked group by all) using (dataset_id)
), summary_objects as (
    select dataset_id, row_number() over (order by urn) as sort_no,
           json_object('id', dataset_id, 'jtd', layout, 'lang', lang, 'n_cols', n_cols, 'n_rows', n_rows,
                       'pkey', pkey, 'urn', urn)::varchar as doc
    from summary
)"""

CATALOG_SUMMARY = f"{WITH_SUMMARY} from summary"

CATALOG_SUMMARY_JSON = f"""{WITH_SUMMARY}
select (sort_no + 999) // 1000 as page_no, count(*) as n_datasets,
       '[' || string_agg(doc, ',' order by sort_no) || ']' as doc
from summary_objects group by all"""

CATALOG_FIELDS = f"{WITH_STORE} select dataset_id, field_pos, urn, field_name, field_type, field_desc from all_fields"

CATALOG_FIELDS_JSON = f"""{WITH_STORE}
select dataset_id, json_object(
    'dataset', json_object('id', dataset_id, 'urn', urn),
    'fields', list(struct_pack(field_desc, field_name, field_type) order by field_pos))::varchar as doc
from all_fields group by dataset_id, urn"""

PRIMARY_KEY_EXTRACT = (
    f"{WITH_STORE} select dataset_id, key_names, key_positions from keyed_datasets"
)

ARRAY_POSITION_MAP = f"""{WITH_STORE}
select dataset_id, field_name, max(field_pos) as field_pos from all_fields where field_name is not null group by all"""

MERGE_COMPATIBLE = f"""{WITH_STORE}
select *, count(*) over alike as n_datasets, min(urn) over alike as first_urn
from (select dataset_id, urn, string_agg(coalesce(field_type, '?'), ',' order by field_pos) as type_signature
      from all_fields group by all)
window alike as (partition by type_signature)
qualify n_datasets > 1"""

_SIZE_LABEL = """
case when n_bytes < 10240 then n_bytes || ' bytes'
     when round(n_bytes / 2 ** 10) < 10240 then round(n_bytes / 2 ** 10)::bigint || ' kB'
     when round(n_bytes / 2 ** 20) < 10240 then round(n_bytes / 2 ** 20)::bigint || ' MB'
     when round(n_bytes / 2 ** 30) < 10240 then round(n_bytes / 2 ** 30)::bigint || ' GB'
     else round(n_bytes / 2 ** 40)::bigint || ' TB' end as size_label"""

DATASET_SIZE = f"""
select *, {_SIZE_LABEL}
from (select dataset_id, urn, count(j) as n_chunks, coalesce(sum(strlen(j)), 0)::bigint as n_bytes
      from dataset_meta left join dataset_chunks using (dataset_id) group by all)"""

NAMESPACE_SIZE = f"""
select *, {_SIZE_LABEL}
from (select ns_name, count(distinct dataset_id) as n_datasets, coalesce(sum(strlen(j)), 0)::bigint as n_bytes
      from dataset_ns left join dataset_meta using (ns_name) left join dataset_chunks using (dataset_id)
      group by all)"""

VALIDATE_CATALOG_LINKS = f"""{WITH_STORE}, links as (
    select *, unnest(['sametypes_as', 'projection_of']) as link_kind,
           unnest([sametypes_as, projection_of]) as target_urn
    from datasets
)
select l.dataset_id, link_kind, target_urn,
       case when t.urn is null then 'unknown'
            when t.urn = l.urn then 'self'
            when t.is_canonic is not true then 'not_canonic'
            when link_kind = 'projection_of' and l.is_canonic then 'canonic_projection'
            when len(l.fields) = 0 or len(t.fields) = 0 then 'no_fields'
            when link_kind = 'sametypes_as' then if(l.field_types = t.field_types, 'ok', 'mismatch')
            when list_has_all(list_zip(t.field_names, t.field_types), list_zip(l.field_names, l.field_types)) then 'ok'
            else 'mismatch' end as status
from links l left join datasets t on t.urn = target_urn where target_urn is not null"""

CANONIC_ROOTS = """
with recursive ways as (
    select dataset_id, [urn] as visited, is_canonic, coalesce(sametypes_as, projection_of) as link from dataset_meta
    union all
    select w.dataset_id, list_append(visited, m.urn), m.is_canonic, coalesce(m.sametypes_as, m.projection_of)
    from ways w join dataset_meta m on m.urn = w.link
    where w.is_canonic is not true and not list_contains(visited, m.urn)
)
select dataset_id,
       case when is_canonic then 'rooted' when link is null then 'unlinked'
            when list_contains(visited, link) then 'cycle' else 'dangling' end as status,
       if(is_canonic, visited[-1], null) as root_urn, if(is_canonic, len(visited) - 1, null)::int as depth
from ways qualify len(visited) = max(len(visited)) over (partition by dataset_id)"""
