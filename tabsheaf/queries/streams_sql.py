"""DuckDB reference queries for the expected final output of the streaming jobs."""

from tabsheaf.queries.bags_sql import WITH_BAGS
from tabsheaf.queries.common_sql import WITH_STORE
from tabsheaf.queries.loads_sql import REQUESTS
from tabsheaf.queries.sources_sql import WITH_VALIDATED_RECORDS

STREAM_CSV_INGEST = f"""{WITH_VALIDATED_RECORDS}
select package_path, resource_pos, file_id, count(*) - count(fault) as n_stored,
       sum(if(fault is null, len(cells) - list_count(cells), 0))::bigint as n_null_cells,
       count(*) filter (fault = 'width') as n_bad_width, count(*) filter (fault = 'type') as n_bad_type
from judged group by all"""

STREAM_CATALOG_SUMMARY = f"""{WITH_STORE}, row_counts as (
    select chunk_id, count(*) as n_rows,
           count(*) filter (case layout when 'tab-1opr' then false when 'tab-aoo' then row_json[1] != '{{'
                                        else row_json[1] != '[' or row_json = '[]' end) as n_bad_rows
    from unpacked group by all
)
select dataset_id, urn, count(*) as n_chunks, sum(strlen(j))::bigint as n_bytes,
       coalesce(sum(n_rows), 0)::bigint as n_rows, coalesce(sum(n_bad_rows), 0)::bigint as n_bad_rows
from dataset_chunks join dataset_meta using (dataset_id) left join row_counts using (chunk_id) group by all"""

STREAM_CATALOG_UPSERT = f"""{WITH_STORE}, winners as (
    from {REQUESTS} where fault is null
    qualify row_number() over (partition by urn order by sent_at desc nulls last, request_id desc) = 1
)
select urn, request_id, coalesce(chosen_layout, layout) as layout,
       coalesce(winners.field_names, datasets.field_names) as field_names, dataset_id is null as is_new
from datasets full join winners using (urn)"""

STREAM_BAG_SUM = f"""{WITH_BAGS}
select seen_at::date as seen_on, e, sum(m)::bigint as m, count(*) as n_bags
from a where seen_at is not null group by all"""
