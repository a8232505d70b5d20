"""DuckDB reference queries for postal-code and city-name matching."""

from tabsheaf.queries.common_sql import (
    CITIES,
    CITY_SYNONYMS,
    PAYMENTS,
    WITH_STORE,
    normalize_term_sql,
)

_WITH_RANGES = rf"""{WITH_STORE}, pairs as (
    select row_no, state, lexlabel, generate_subscripts(texts, 1)::int as range_pos,
           try_cast(string_split(unnest(texts), ' ') as bigint[]) as bounds
    from (select *, replace(postalcode_ranges, '-', '') as bare, string_split(bare[2:-2], '] [') as texts
          from {CITIES})
    where regexp_full_match(bare, '\[\d+ \d+\]( \[\d+ \d+\])*')
), ranges as (
    select * exclude (bounds), try_cast(bounds[1] as int) as lo, try_cast(bounds[2] + 1 as int) as hi from pairs
    qualify bool_and((bounds[1] <= bounds[2] and bounds[2] < 2147483647) is true) over (partition by row_no)
)"""

RANGES_PARSE = f"{_WITH_RANGES} select row_no, range_pos, lo, hi from ranges"

RANGES_FORMAT = f"""{_WITH_RANGES}
select state, lexlabel, string_agg(printf('[%d %d]', lo, hi - 1), ' ' order by lo, hi) as ranges_text,
       count(*) as n_ranges
from ranges group by all"""

POSTAL_RANGE_LOOKUP = rf"""{_WITH_RANGES}, codes as (
    select chunk_id, pos, try_cast(regexp_extract(replace(postal_code, '-', ''), '^\d{{1,9}}$') as int) as code
    from {PAYMENTS}
)
select chunk_id, pos, code, count(distinct row_no) as n_cities, first(row_no order by hi - lo, row_no) as city_row_no,
       first(lexlabel order by hi - lo, row_no) as lexlabel
from codes left join ranges on lo <= code and code < hi group by all"""

CITY_NAME_RESOLVE = f"""{WITH_STORE}, candidates as (
    select state, term, matched_by, count(distinct lexlabel) as n_candidates, min(lexlabel) as lexlabel
    from (select state, {normalize_term_sql("name")} as term, 'name' as matched_by, lexlabel from {CITIES}
          union all select state, {normalize_term_sql("synonym")}, 'synonym', lexlabel from {CITY_SYNONYMS})
    where lexlabel is not null and term != '' group by all
)
select chunk_id, pos, coalesce(matched_by, 'none') as matched_by, coalesce(n_candidates, 0) as n_candidates, lexlabel
from (select *, {normalize_term_sql("city")} as term from {PAYMENTS}) left join candidates using (state, term)
qualify row_number() over (partition by chunk_id, pos order by candidates.matched_by) = 1"""

POSTAL_RANGE_OVERLAPS = f"""{_WITH_RANGES}, shared as (
    select a.row_no as row_no_a, b.row_no as row_no_b, greatest(a.lo, b.lo) as start, least(a.hi, b.hi) as stop
    from ranges a join ranges b on a.lo < b.hi and b.lo < a.hi and a.row_no < b.row_no
)
select row_no_a, row_no_b, min(start) as first_code,
       sum(greatest(stop - greatest(start, covered), 0))::bigint as n_codes
from (select *, max(stop) over (partition by row_no_a, row_no_b order by start, stop
                                rows between unbounded preceding and 1 preceding) as covered from shared)
group by all"""

SYNONYM_CLUSTERS = f"""{WITH_STORE}, named as (
    select state, lexlabel, {normalize_term_sql("name")} as term from {CITIES} where state || lexlabel is not null
), terms as (
    from named
    union select state, lexlabel, {normalize_term_sql("synonym")} from {CITY_SYNONYMS} semi join named using (state, lexlabel)
), reached(state, lexlabel, other) as (
    select state, lexlabel, lexlabel from named
    union
    select r.state, r.lexlabel, b.lexlabel
    from reached r join terms a on (a.state, a.lexlabel) = (r.state, r.other)
    join terms b on b.state = a.state and b.term = a.term and a.term != ''
)
select state, lexlabel, min(other) as cluster_label, count(*) as n_cities from reached group by all"""
