"""DuckDB reference SQL for the expected export contents."""

from tabsheaf.queries.catalog_sql import WITH_SUMMARY
from tabsheaf.queries.common_sql import EXCLUDE_METADATA_COLUMNS, PAYMENTS, WITH_STORE
from tabsheaf.queries.views_sql import ROW_AS_OBJECT

EXPORT_CSV = f"{WITH_STORE} select * {EXCLUDE_METADATA_COLUMNS} from {PAYMENTS}"

EXPORT_JSON_ARRAYS = f"""{WITH_STORE}
select row_no, row_json from stored_rows where urn = 'geo:city_codes'
union all
select 0, to_json(field_names)::varchar from datasets where urn = 'geo:city_codes'"""

EXPORT_JSON_OBJECTS = f"""{WITH_STORE}
select row_no, {ROW_AS_OBJECT} as row_json from stored_rows where urn = 'fiscal:payments'"""

EXPORT_QUERY = f"""{WITH_STORE}
select unnest(['csv', 'text']) as out_format, *
from (select payee, count(*) as n_payments, sum(amount) as total_amount, max(paid_at) as last_paid_at
      from {PAYMENTS} group by all)"""

EXPORT_CATALOG = f"{WITH_SUMMARY} from summary_objects"
