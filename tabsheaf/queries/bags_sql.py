"""DuckDB reference SQL for the bag queries."""

from tabsheaf.queries.common_sql import PAYMENTS, WITH_STORE, try_parse_json_sql


def _elements_sql(bag_column: str) -> str:
    return f"""
    select bag_id, bag_group, seen_at, key as e, if(type like '%BIGINT', try_cast(value as int), null)::bigint as m
    from distinct_bags, json_each({bag_column})"""


WITH_BAGS = f"""
with distinct_bags as (
    select distinct bag_id, bag_group, seen_at,
           case when json_type({try_parse_json_sql("bag_a")}) = 'OBJECT' then bag_a end as first_bag,
           case when json_type({try_parse_json_sql("bag_b")}) = 'OBJECT' then bag_b end as second_bag
    from bags
), a as ({_elements_sql("first_bag")}
), b as ({_elements_sql("second_bag")}
), group_sizes as (select bag_group, count(*) as n_bags from distinct_bags group by all)"""

BAG_EXPLODE = f"{WITH_BAGS} select bag_id, e, bag_group, m from a"

BAG_CARDINALITY = f"""{WITH_BAGS}
select bag_id, if(first_bag is null, null, coalesce(sum(m), 0))::bigint as total
from distinct_bags left join a using (bag_id) group by bag_id, first_bag"""

BAG_CONTAINS = f"{WITH_BAGS} select bag_id, bag_group, m from a where e = 'other' and m is not null"

BAG_SCALE = f"{WITH_BAGS} select bag_id, unnest([3, 0, -1]) as factor, e, unnest([3 * m, 0 * m, -m]) as m from a"

BAG_INTERSECT_PAIR = f"""{WITH_BAGS}
select bag_id, e, case when a.m <= b.m then a.m when a.m > b.m then b.m end as m from a join b using (bag_id, e)"""

BAG_UNION_PAIR = f"""{WITH_BAGS}
select bag_id, e, max(m) as m_max, sum(m)::bigint as m_sum from (from a union all from b) group by all"""

BAG_IS_SUB_PAIR = f"""{WITH_BAGS}, compared as (
    select bag_id, bool_and(a.e is null or coalesce(a.m <= b.m, b.m is not null)) as a_in_b,
                   bool_and(b.e is null or coalesce(b.m <= a.m, a.m is not null)) as b_in_a
    from a full join b using (bag_id, e) group by all
)
select bag_id, if(first_bag || second_bag is null, null, a_in_b is not false) as a_in_b,
               if(first_bag || second_bag is null, null, b_in_a is not false) as b_in_a
from distinct_bags left join compared using (bag_id)"""

BAG_INTERSECT_ALL = f"""{WITH_BAGS}
select bag_group, e, min(m) as m from a join group_sizes using (bag_group)
group by bag_group, e, n_bags having count(*) = n_bags"""

BAG_UNION_ALL = f"{WITH_BAGS} select bag_group, e, max(m) as m from a group by all"

BAG_SUM_ALL = (
    f"{WITH_BAGS} select bag_group, e, sum(m)::bigint as m from a group by all"
)

BAG_IS_SUB_ALL = f"""{WITH_BAGS}, everywhere as (
    select bag_group, e, min(m) as least from a join group_sizes using (bag_group)
    group by bag_group, e, n_bags having count(m) = n_bags
)
select bag_id, bag_group, if(second_bag is null, null, bag_id not in (
    select bag_id from b left join everywhere using (bag_group, e) where least is null or m > least)) as is_sub
from distinct_bags"""

MAP_MERGE_AGG = f"""{WITH_BAGS}
select bag_group, e, m, bag_id as last_bag_id from a
qualify row_number() over (partition by bag_group, e order by seen_at desc nulls last, bag_id desc) = 1"""

BAG_FROM_ROWS = f"""{WITH_STORE}, tagged as (
    select state, date_trunc('month', paid_at)::date as paid_month, unnest(list_append(tags, null)) as e
    from {PAYMENTS} where state is not null and paid_at is not null
)
select state, paid_month, '{{' || coalesce(string_agg(to_json(e) || ':' || m, ',' order by e), '') || '}}' as bag,
       sum(m)::bigint as total
from (select *, count(e) as m from tagged group by all) group by all"""

BAG_SIMILAR_PAIRS = f"""{WITH_BAGS}, compared as (
    select bag_id, e, m, sum(m) over bag as weight from a where m > 0
    window bag as (partition by bag_id) qualify count(*) over bag >= 5
)
select x.bag_id as bag_id_a, y.bag_id as bag_id_b,
       sum(least(x.m, y.m)) / (x.weight + y.weight - sum(least(x.m, y.m))) as similarity
from compared x join compared y on x.e = y.e and x.bag_id < y.bag_id
group by x.bag_id, y.bag_id, x.weight, y.weight having similarity >= 0.8"""
