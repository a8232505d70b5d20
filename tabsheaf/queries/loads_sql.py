"""DuckDB reference SQL for the expected results of dataset loads and registrations."""

from tabsheaf.queries.common_sql import (
    descriptor_columns_sql,
    normalize_term_sql,
    cast_text_sql,
    try_parse_json_sql,
)
from tabsheaf.queries.sources_sql import (
    VALIDATION_COLUMNS,
    WITH_CORRECTED_RESOURCES,
    WITH_VALIDATED_RECORDS,
    WITH_SCHEMALESS_FILES,
    build_file_urn,
)

DATASET_FROM_QUERY = """
select o_orderkey, o_orderdate, o_orderstatus, o_totalprice, c_name, c_mktsegment
from orders left join customer on o_custkey = c_custkey"""

REQUESTS = f"""(
    select request_id, sent_at, coalesce(ns_name, '') as namespace, coalesce(layout, 'tab-aoa') as chosen_layout,
           {normalize_term_sql("dataset_name")} as uname, if(namespace = '', uname, lower(namespace) || ':' || uname) as urn,
           case when coalesce(uname, '') = '' then 'no_name'
                when namespace != {normalize_term_sql("namespace")} then 'bad_namespace'
                when chosen_layout not in ('tab-aoa', 'tab-aoo', 'tab-1apr', 'tab-1opr', 'bag', 'objs-free',
                                           'json-ld', 'tab-aoa-trans1') then 'bad_layout' end as fault,
           {try_parse_json_sql("info")} as descriptor, {descriptor_columns_sql("descriptor")}
    from (select distinct * from catalog_requests)
)"""

CATALOG_DERIVE = f"""
select request_id, uname, urn, field_names, field_types,
       case when fault is not null then fault
            when urn in (select urn from dataset_meta) then 'duplicate'
            when request_id > min(request_id) over (partition by urn, fault) then 'duplicate'
            else 'registered' end as status
from {REQUESTS}"""

_STORED_COUNTS = """if(status = 'loaded', coalesce(n_records, 0), 0) as n_rows,
       if(status = 'loaded', coalesce(n_nulls, 0), 0)::bigint as n_null_cells"""

MANIFEST_INGEST = f"""{WITH_CORRECTED_RESOURCES}, kept as (
    select *, {build_file_urn("ns_name", "resource_path")} as urn
    from corrected left join (from deliveries where age = 1) using (file_path) where is_kept
), contents as (
    select entry_id, resource_pos, count(*) as n_records, count(fault) as n_faults,
           sum(len(cells) - list_count(cells)) as n_nulls
    from (select *, {VALIDATION_COLUMNS} from kept join csv_records using (file_id) where record_no != 0) group by all
)
select entry_id, resource_pos, urn,
       case when urn is null or ns_name != {normalize_term_sql("ns_name")} then 'bad_name'
            when row_number() over (partition by urn order by entry_id, resource_pos) > 1 then 'duplicate'
            when file_id is null then 'no_file'
            when len(fields) = 0 or n_faults > 0 then 'bad_data' else 'loaded' end as status,
       len(fields)::int as n_cols, {_STORED_COUNTS}
from kept left join contents using (entry_id, resource_pos)"""

CSV_FOLDER_INGEST = f"""{WITH_SCHEMALESS_FILES}, contents as (
    select entry_id, file_path, count(*) as n_records, bool_and(has_width) as is_sound,
           sum(len(cells) - list_count(cells)) as n_nulls
    from split where record_no != 0 group by all
), signatures as (
    select entry_id, file_path, string_agg(field_type, ',' order by field_pos) as signature from inferred group by all
)
select entry_id, file_path, urn,
       case when entry_key != {normalize_term_sql("entry_key")} then 'bad_name'
            when row_number() over (partition by urn order by entry_id, file_path) > 1 then 'duplicate'
            when file_id is null then 'no_file'
            when signature is null or not is_sound then 'bad_data' else 'loaded' end as status,
       if(status = 'loaded', signature, null) as field_types, {_STORED_COUNTS}
from files left join contents using (entry_id, file_path) left join signatures using (entry_id, file_path)"""

_TRANSFER_COLUMNS = (
    "transfer_id booked_on posted_at state payee amount approved tags memo".split()
)
_TRANSFER_TYPES = (
    "integer date datetime string string number boolean array string".split()
)
_TRANSFER_ITEMS = ", ".join(
    f"{cast_text_sql(f'cells[{position}]', field_type)} as {column}"
    for position, (column, field_type) in enumerate(
        zip(_TRANSFER_COLUMNS, _TRANSFER_TYPES), start=1
    )
)

DATASET_INGEST = f"""
select row_number() over (order by record_no) as row_no, {_TRANSFER_ITEMS}
from (select record_no, {_TRANSFER_TYPES} as field_types, {VALIDATION_COLUMNS} from csv_records
      where record_no != 0 and file_id = (select first(file_id order by modified_at desc, file_id desc)
                                          from csv_files where file_path = 'civic/ledger/data/transfers.csv'))
qualify count(fault) over () = 0"""

DATASET_RELOAD = f"""{WITH_VALIDATED_RECORDS}, loads as (
    select package_path, resource_pos, file_id, deliveries.age, count(record_no) as n_records,
           count(fault) = 0 as is_accepted
    from resources join deliveries using (file_path) left join judged using (package_path, resource_pos, file_id)
    where len(resources.fields) > 0 group by all
)
select package_path, resource_pos, unnest(['replace', 'append']) as load_mode,
       count(*) filter (is_accepted) as n_accepted, count(*) filter (not is_accepted) as n_refused,
       arg_min(file_id, age) filter (is_accepted) as last_file_id,
       unnest([coalesce(arg_min(n_records, age) filter (is_accepted), 0),
               coalesce(sum(n_records) filter (is_accepted), 0)::bigint]) as n_rows
from loads group by package_path, resource_pos having count(*) > 1"""
