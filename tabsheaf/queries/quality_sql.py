"""DuckDB reference queries for validation, assertions and profiling."""

from tabsheaf.queries.common_sql import (
    CITIES,
    CITY_SYNONYMS,
    COUNTRIES,
    LANGUAGE_TAGS,
    STATES,
    WITH_STORE,
    is_type_mismatch_sql,
    cast_text_sql,
    try_parse_json_sql,
)
from tabsheaf.queries.views_sql import WITH_KEYS

VALIDATE_PRIMARY_KEY = f"""{WITH_KEYS}
select dataset_id, min(row_no) as first_row_no, max(row_no) as last_row_no, key_cells, count(*) as n_rows
from keys where list_count(key_cells) = len(key_cells) group by all having n_rows > 1"""

VALIDATE_CELL_TYPES = f"""{WITH_STORE}
select chunk_id, pos, field_pos, dataset_id, field_type, value as cell_text
from cell_values where {is_type_mismatch_sql("value", "field_type")}"""

VALIDATE_FOREIGN_KEYS = f"""{WITH_STORE}, orphans(child_urn, value_1, value_2) as (
    select 'ref:language_tags', territory, ''
    from {LANGUAGE_TAGS} child anti join {COUNTRIES} parent on territory = iso3166_1_alpha_2
    union all
    select 'geo:state_codes', country, ''
    from {STATES} child anti join {COUNTRIES} parent on country = iso3166_1_alpha_2
    union all
    select 'geo:city_codes', state, '' from {CITIES} child anti join {STATES} parent on state = subdivision
    union all
    select 'geo:city_synonyms', state, lexlabel
    from {CITY_SYNONYMS} child anti join {CITIES} parent using (state, lexlabel)
)
select *, count(*) as n_rows from orphans where value_1 || value_2 is not null group by all"""

ASSERT_RULES = f"""{WITH_STORE}, rules as (
    select dataset_id, generate_subscripts(listed, 1)::int as rule_pos, unnest(listed, recursive := true)
    from (select dataset_id, json_transform({try_parse_json_sql("asserts")}, '[{{
              "code": "text", "pgroup": "text", "field": "text", "test": "text", "value": "decimal(38,18)",
              "is_warning": "boolean", "message": "text", "message_fail": "text"}}]') as listed
          from dataset_meta)
), failures as (
    select dataset_id, rule_pos, count(*) as n_failed
    from (select *, cells[list_position(field_names, field)] as cell from rules join stored_rows using (dataset_id))
    where case test when 'filled' then cell is not null
                    when 'min' then {cast_text_sql("cell", "number")} >= value
                    when 'max_length' then length(cell) <= value end is not true
    group by all
)
select dataset_id, rule_pos, code, coalesce(pgroup, 'main') as pgroup,
       case when n_failed is null then 'SUCCESS' when is_warning then 'WARNING' else 'ERROR' end as status,
       if(n_failed is null, message, message_fail) as message, coalesce(n_failed, 0) as n_failed
from rules left join failures using (dataset_id, rule_pos)"""

_WITH_ASSERTION_ITEMS = f"""
with items as (
    select run_id, key::int + 1 as item_pos, dataset_id, coalesce(value->>'pgroup', 'main') as pgroup,
           value->>'status' as status, value->>'code' as code, coalesce(value->>'message', '') as message,
           nullif((value->'data')::varchar, 'null') as data_json
    from assert_runs, json_each({try_parse_json_sql("assert_list")})
)"""

ASSERT_FAILURES = f"{_WITH_ASSERTION_ITEMS} from items where upper(status) != 'SUCCESS'"

ASSERT_REPORT = f"""{_WITH_ASSERTION_ITEMS}, latest as (
    select dataset_id, first(run_id order by ran_at desc nulls last, run_id desc) as run_id
    from assert_runs group by all
), lines as (
    select *, concat('* ', code, ' of ', pgroup, ': ', status, ' - ', message, '.') as line from items
)
select dataset_id, run_id, coalesce(string_agg(line, chr(10) order by item_pos), '') as report_all,
       coalesce(string_agg(line, chr(10) order by item_pos) filter (upper(status) != 'SUCCESS'), '') as report_failures
from latest left join lines using (dataset_id, run_id) group by all"""

COLUMN_PROFILE = f"""{WITH_STORE}, frequencies as (
    select dataset_id, field_pos, value, count(*) as n,
           case when field_type in ('integer', 'bigint', 'year', 'number', 'float')
                     and not {is_type_mismatch_sql("value", "field_type")} then try_cast(value as double) end as number
    from cell_values group by dataset_id, field_pos, field_type, value
)
select dataset_id, field_pos, coalesce(sum(n) filter (value is not null), 0)::bigint as n_values,
       coalesce(sum(n) filter (value is null), 0)::bigint as n_nulls, count(value) as n_distinct,
       max(length(value))::int as max_length,
       first(value order by n desc, value) filter (value is not null) as top_value,
       coalesce(max(n) filter (value is not null), 0) as top_count, min(number) as min_number, max(number) as max_number
from all_fields left join frequencies using (dataset_id, field_pos) group by all"""

DUPLICATE_DATASETS = f"""{WITH_STORE}
select dataset_id, urn, min(urn) over alike as first_urn, count(*) over alike as n_datasets, n_rows
from (select dataset_id, urn, count(*) as n_rows, string_agg(to_json(cells), '' order by cells) as content
      from stored_rows where len(cells) > 0 group by all)
window alike as (partition by content)
qualify n_datasets > 1"""

JOIN_KEY_DISCOVERY = f"""{WITH_STORE}, strings as (
    select *, count(*) over (partition by dataset_id, field_pos) as n_distinct
    from (select distinct dataset_id, field_pos, value from cell_values
          where field_type = 'string' and value is not null)
), keys as (
    select dataset_id as parent_id, value from strings join keyed_datasets using (dataset_id)
    where key_positions = [field_pos]
)
select dataset_id, field_pos, parent_id, n_distinct, count(*) as n_found
from strings join keys using (value) where n_distinct >= 5 and parent_id != dataset_id
group by all having 10 * n_found >= 9 * n_distinct"""
