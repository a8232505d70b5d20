"""DuckDB reference SQL for the column function queries."""

from tabsheaf.queries.common_sql import (
    PAYMENTS,
    WITH_STORE,
    normalize_term_sql,
    token_to_text,
    tokenize_json,
    cast_text_sql,
)


def _select_from_payments(select_list: str) -> str:
    return f"{WITH_STORE} select chunk_id, pos, {select_list} from {PAYMENTS}"


def _slice_sum(first: int, last: int, field_type: str) -> str:
    values = f"[{cast_text_sql('cell', field_type)} for cell in texts[{first}:{last}] if cell is not null]"
    return f"if(list_count({values}) < len({values}), null, coalesce(list_sum({values}), 0))"


_WITH_TEXTS = f"""{WITH_STORE}, listed as (
    select *, if(row_json[1] = '[', [{token_to_text("token")} for token in {tokenize_json("row_json")}], null) as texts
    from unpacked
)"""

SLICE_SUM_FLOAT = f"""{_WITH_TEXTS}
select chunk_id, pos, {_slice_sum(4, 15, "float")} as year_total, {_slice_sum(4, 6, "float")} as q1_total
from listed where urn = 'fiscal:budget'"""

SLICE_SUM_INT = f"""{_WITH_TEXTS}
select chunk_id, pos, try_cast({_slice_sum(3, -1, "integer")} as bigint) as total, total is null as failed
from listed where urn = 'census:age_counts'"""

JSON_ARRAY_TO_TEXT = f"{_WITH_TEXTS} select chunk_id, dataset_id, texts as cells from listed where layout = 'tab-1apr'"

ROUND_MEASURES = _select_from_payments(
    """round(rate::text::decimal(38,18))::text::double as rate_0,
       round(rate::text::decimal(38,18), 2)::text::double as rate_2"""
)

_PAYEE_ID = "('0x' || sha1(payee)[:7])::int"

HASH_ID = _select_from_payments(f"if(payee = '', 0, {_PAYEE_ID}) as payee_hash")

HASH_BUCKET = _select_from_payments(
    f"""if(payee = '', '0', [cut for cut in [substring({_PAYEE_ID}::text, i, 2) for i in range(2, 7)]
                             if cut[1] != '0'][1]) as bucket"""
)

TERM_NORMALIZE = _select_from_payments(
    f"{normalize_term_sql('payee')} as payee_term, {normalize_term_sql('memo')} as memo_term"
)

TEXT_PREVIEW = _select_from_payments(
    "if(length(memo) > 60, memo[:60] || '...', memo) as preview"
)

ARRAY_DEDUPE = _select_from_payments(
    """list_sort(list_distinct(tags)) || if(list_count(tags) < len(tags), [null], []) as tags_distinct,
       list_sort(list_distinct(tags)) as tags_no_nulls"""
)

ARRAY_DROP_FIRST = _select_from_payments("tags[2:] as tags_rest")
