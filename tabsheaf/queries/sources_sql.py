"""DuckDB reference queries for packages and CSV files."""

from tabsheaf.queries.common_sql import (
    base_name_sql,
    descriptor_columns_sql,
    is_type_mismatch_sql,
    cast_text_sql,
    try_parse_json_sql,
)


def split_csv_record(separator: str) -> str:
    """Return a SQL expression that splits `record_text` into cells on a single-character separator."""
    pattern = f"""'[' || {separator} || ']((?:"[^"]*"|[^"' || {separator} || '])*)'"""
    return f"""[if(raw[1] = '"', replace(raw[2:-2], '""', '"'), nullif(raw, ''))
                for raw in regexp_extract_all({separator} || record_text, {pattern}, 1)]"""


def build_file_urn(namespace: str, path: str) -> str:
    stem = rf"regexp_replace(string_split({path}, '/')[-1], '\.[^.]*$', '')"
    name = rf"lower(regexp_replace(replace(strip_accents({stem}), 'ß', 'ss'), '\W+', '_', 'g'))"
    return f"if({namespace} = '', '', {namespace} || ':') || {name}"


_WITH_RESOURCES = f"""
with resources as (
    select package_path, key::int + 1 as resource_pos, value->>'name' as resource_name,
           value->>'path' as resource_path, package_path || '/' || resource_path as file_path,
           coalesce(nullif(value->>'ns', ''), split_part(package_path, '/', 1)) as ns_name,
           value->>'lang' as lang, {descriptor_columns_sql("value")}
    from packages, json_each({try_parse_json_sql("descriptor_json")}, '$.resources')
), deliveries as (
    select *, row_number() over (partition by file_path order by modified_at desc, file_id desc) as age from csv_files
)"""

_TYPE_MISMATCH_FLAGS = f"list_transform(cells, lambda cell, i: {is_type_mismatch_sql('cell', 'field_types[i]')})"
# SELECT expressions that validate `record_text` against `field_types`.
VALIDATION_COLUMNS = f"""{split_csv_record("','")} as cells, list_position({_TYPE_MISMATCH_FLAGS}, true) as first_misfit,
    case when len(cells) != len(field_types) then 'width' when first_misfit is not null then 'type' end as fault"""

WITH_VALIDATED_RECORDS = f"""{_WITH_RESOURCES}, judged as (
    select *, {VALIDATION_COLUMNS} from resources join deliveries using (file_path) join csv_records using (file_id)
    where record_no != 0 and len(fields) > 0
)"""

_CORRECTED_MEMBERS = ", ".join(
    f"'{member}', coalesce(json_extract(fix, '{member}'), json_extract(value, '{member}'))"
    for member in ("name", "path", "ns", "lang", "primaryKey", "schema")
)

WITH_CORRECTED_RESOURCES = f"""{_WITH_RESOURCES}, entries as (
    select entry_id, entry_key as package_path, {try_parse_json_sql("spec")} as parsed,
           if(json_type(parsed) = 'VARCHAR', nullif(parsed->>'$', ''), null) as selector
    from manifest_entries where entry_group in ('remote', 'local')
), corrected as (
    select entry_id, key::int + 1 as resource_pos,
           json_extract(parsed, '/_corrections_/resources/' || key) as fix, json_object({_CORRECTED_MEMBERS}) as info,
           info->>'name' as resource_name, info->>'path' as resource_path, info->>'lang' as lang,
           package_path || '/' || resource_path as file_path,
           coalesce(nullif(info->>'ns', ''), parsed->>'$._corrections_.ns', split_part(package_path, '/', 1))
               as ns_name,
           (selector is null or selector in (resource_name, resource_path)) is true as is_kept, {descriptor_columns_sql("info")}
    from entries join packages using (package_path), json_each({try_parse_json_sql("descriptor_json")}, '$.resources')
)"""

_TYPE_INFERENCE_CASES = " ".join(
    f"when count({cast_text_sql('cell', name)}) = count(cell) then '{name}'"
    for name in ("boolean", "number", "date", "datetime")
)

WITH_SCHEMALESS_FILES = f"""{_WITH_RESOURCES}, entries as (
    select entry_id, entry_key, {try_parse_json_sql("spec")} as parsed, coalesce(nullif(parsed->>'separator', ''), ',') as sep,
           if(json_type(parsed) = 'VARCHAR', parsed->>'$', parsed->>'folder') as folder
    from manifest_entries where entry_group = 'local-csv'
), files as (
    select entry_id, entry_key, file_path, file_id, sep, {build_file_urn("entry_key", "file_path")} as urn
    from (select entry_id, unnest(json_extract_string(parsed, '$[*]')) as file_path from entries
          union select entry_id, file_path
          from entries join csv_files on folder || '/' = regexp_extract(file_path, '^(.*/)[^/]*[.]csv$', 1))
    join entries using (entry_id) left join (from deliveries where age = 1) using (file_path)
    where file_path is not null
), split as (
    select entry_id, file_path, record_no, {split_csv_record("sep")} as cells,
           len(cells) = max(len(cells)) filter (record_no = 0) over (partition by entry_id, file_path) as has_width
    from files join csv_records using (file_id)
), inferred as (
    select entry_id, file_path, field_pos, max(name) as field_name,
           case when count(cell) = 0 then 'string' {_TYPE_INFERENCE_CASES} else 'string' end as field_type,
           count(cell) as n_values
    from (select entry_id, file_path, generate_subscripts(cells, 1)::int as field_pos, unnest(cells) as text, record_no
          from split where has_width),
         lateral (select if(record_no = 0, text, null) as name, if(record_no = 0, null, text) as cell)
    group by entry_id, file_path, field_pos
)"""

DESCRIPTOR_CORRECTIONS = f"""{WITH_CORRECTED_RESOURCES}
select entry_id, resource_pos, resource_name, resource_path, ns_name, lang, key_names, field_types from corrected"""

RESOURCE_FILTER = f"""{WITH_CORRECTED_RESOURCES}
select entry_id, resource_pos, 'kept' as status, resource_name, resource_path from corrected where is_kept
union all
select entry_id, 0, if(count(resource_pos) = 0, 'no_package', 'no_match'), null, null
from entries left join corrected using (entry_id) group by entry_id having bool_or(is_kept) is not true"""

CSV_FOLDER_SCAN = (
    f"{WITH_SCHEMALESS_FILES} select entry_id, file_path, file_id, sep, urn from files"
)

CSV_INFER_TYPES = f"{WITH_SCHEMALESS_FILES} from inferred"

CSV_HEADER_DRIFT = f"""{_WITH_RESOURCES}, headers as (
    select package_path, resource_pos, [coalesce(name, '') for name in field_names] as declared,
           [coalesce(cell, '') for cell in {split_csv_record("','")}] as found
    from resources join deliveries using (file_path) join csv_records using (file_id) where age = 1 and record_no = 0
)
select package_path, resource_pos, i::int as field_pos, declared[i] as declared_name, found[i] as header_name,
       case when header_name is null then 'missing' when declared_name is null then 'extra'
            when {base_name_sql("declared_name")} = {base_name_sql("header_name")} then 'spelling'
            when list_contains(declared, header_name) then 'moved' else 'renamed' end as drift
from (select *, unnest(generate_series(1, greatest(len(declared), len(found)))) as i from headers)
where declared_name is distinct from header_name"""

PACKAGE_SCAN = f"""{_WITH_RESOURCES}
select package_path, resource_pos, resource_name, resource_path, ns_name, lang, len(fields)::int as n_fields
from resources"""

CSV_SCAN = f"""{WITH_VALIDATED_RECORDS}
select package_path, resource_pos, record_no, cells, fault, if(fault = 'type', first_misfit, null) as bad_pos
from judged where age = 1"""

CSV_DELIVERY_DIFF = f"""{_WITH_RESOURCES}
select file_path, record_text, count(*) filter (age = 2) as n_before, count(*) filter (age = 1) as n_after
from deliveries join csv_records using (file_id)
where record_no != 0 and file_path in (select file_path from deliveries where age = 2)
group by all having n_before != n_after"""
