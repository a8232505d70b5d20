"""DuckDB reference queries for the expected store contents after merges, upserts and drops."""

from tabsheaf.queries.catalog_sql import WITH_SUMMARY
from tabsheaf.queries.common_sql import (
    CITIES,
    CITY_COLUMNS,
    CITY_UPDATES,
    EXCLUDE_METADATA_COLUMNS,
    WITH_STORE,
    normalize_term_sql,
    view,
)

MERGE_INTO = f"""{WITH_STORE}
select * {EXCLUDE_METADATA_COLUMNS}
from (from {CITIES} union all from {CITY_UPDATES} union all from {view("geo:city_archive", CITY_COLUMNS)})"""

DATASET_DROP = f"""{WITH_SUMMARY}, dropped as (
    select distinct unnest(source_urns) as urn, true as is_dropped from merge_requests where verb = 'drop'
)
select dataset_id, urn, is_dropped is null as in_catalog, if(is_dropped, 0, n_rows) as n_rows
from summary left join dropped using (urn)"""

DATASET_UPSERT = f"""{WITH_STORE}, cities as (from {CITIES}), updates as (
    from {CITY_UPDATES} where state || lexlabel is not null
    qualify row_no = max(row_no) over (partition by state, lexlabel)
)
select * {EXCLUDE_METADATA_COLUMNS}, 'kept' as change_kind from cities anti join updates using (state, lexlabel)
union all
select * {EXCLUDE_METADATA_COLUMNS}, 'updated' from updates semi join cities using (state, lexlabel)
union all
select * {EXCLUDE_METADATA_COLUMNS}, 'inserted' from updates anti join cities using (state, lexlabel)"""

MERGE_TO_NEW = f"""{WITH_STORE}, sources as (
    select distinct merge_id, {normalize_term_sql("target_name")} as new_urn, unnest(source_urns) as urn
    from merge_requests where verb = 'new'
), accepted as (
    select min(merge_id) as merge_id
    from (select merge_id, new_urn from sources left join datasets using (urn) group by all
          having count(*) filter (len(fields) > 0) = count(*) and count(distinct field_types) = 1)
    where new_urn != '' and new_urn not in (select urn from dataset_meta) group by new_urn
)
select new_urn, urn as source_urn, row_no as source_row_no, merge_id, list_append(cells, urn) as cells
from accepted join sources using (merge_id) join stored_rows using (urn)"""
