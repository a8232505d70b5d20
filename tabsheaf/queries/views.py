"""Queries over stored datasets: typed views, joins, SQL and raw rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsheaf.dataset import Dataset
from tabsheaf.operators import links, rows, validation
from tabsheaf.operators.rows import ROW_LOCATION_COLUMNS
from tabsheaf.operators.views import key_sorted_view
from tabsheaf.plans.joins import lookup_join
from tabsheaf.plans.numbering import sort_with_rank
from tabsheaf.queries.common import (
    BUDGET,
    CITIES,
    COUNTRIES,
    LANGUAGE_TAGS,
    LANGUAGES,
    PAYMENTS,
)
from tabsheaf.store import Store

# Pre-aggregate payments by state so that a hot state key cannot skew the join.
PAYMENTS_BY_STATE_AND_YEAR_SQL = """
with yearly as (
    select state, year(paid_at) as paid_year, count(*) as n_payments, sum(amount) as amount
    from vw_fiscal_payments
    group by state, paid_year
), named as (
    select normalize_term(s.name) as state_term, paid_year, n_payments, amount
    from yearly join vw_geo_state_codes s on yearly.state = s.subdivision
), totals as (
    select state_term, paid_year, sum(n_payments) as n_payments, sum(amount) as total_amount,
           (select max(n_rows) from catalog_summary where dataset_id = :payments_id) as n_all
    from named
    group by state_term, paid_year
)
select state_term, paid_year, n_payments, total_amount, safe_percent(n_payments, n_all) as row_percent
from totals
"""

# Aggregate each of the three datasets to one row per state before joining them.
STATE_REPORT_SQL = """
with budgets as (
    select state, sum(total) as budget
    from (select cells[1] as state, slice_sum_float(row_json, 3, 14) as total from raw_fiscal_budget)
    group by state
), populations as (
    select state, sum(cast(total as decimal(28, 0))) as people
    from (select cells[1] as state, slice_sum_int(row_json, 2) as total from raw_census_age_counts)
    group by state
), cities as (
    select state, count(*) as n_cities, count(spans) as n_covered,
           min(array_min(spans.lo)) as lo, max(array_max(spans.hi)) as hi
    from (select state, parse_ranges(postalcode_ranges) as spans from vw_geo_city_codes)
    group by state
)
select state, budget, people,
       safe_percent(n_covered, n_cities, 2) as covered_pct,
       safe_percent_int(n_covered, n_cities) as covered_int,
       format_ranges(if(n_covered > 0, array(struct(lo, hi)), null)) as code_span,
       column_name(state) as state_column,
       hash_bucket(state, 3, 3) as bucket
from budgets full join populations using (state) full join cities using (state)
where state is not null
"""


def typed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed payments view with row numbers in storage order and a per-row count of failed casts."""
    view = Store.from_tables(spark, data_dir).view(
        PAYMENTS, extras=["row_no", "n_misfits"]
    )
    return view.select(
        *[column for column in view.columns if column != "n_misfits"], "n_misfits"
    )


def view_key_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row numbers in storage order and key order for datasets with a simple key, a composite key and no key."""
    store = Store.from_tables(spark, data_dir)
    sorted_views = [
        key_sorted_view(store.chunks, dataset, columns=[]).select(
            F.lit(dataset.urn).alias("urn"), "*"
        )
        for dataset in store.datasets(PAYMENTS, CITIES, LANGUAGE_TAGS)
    ]
    return reduce(DataFrame.unionByName, sorted_views)


def _join_tags_with_countries(
    store: Store, tags: Dataset, countries: Dataset
) -> DataFrame:
    country_names = store.view(countries, "iso3166_1_alpha_2", "official_name_en").toDF(
        "territory", "official_name_en"
    )
    return lookup_join(
        store.view(tags, extras=ROW_LOCATION_COLUMNS),
        country_names,
        ["territory"],
        spread_by=ROW_LOCATION_COLUMNS,
    )


def dataset_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join two typed views to enrich language tags with their country name."""
    store = Store.from_tables(spark, data_dir)
    tags, countries = store.datasets(LANGUAGE_TAGS, COUNTRIES)
    tag_columns = [field.column for field in tags.fields]
    return _join_tags_with_countries(store, tags, countries).select(
        *tag_columns, "official_name_en"
    )


def dataset_join_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return language tags with their language and country names, sorted and ranked by tag."""
    store = Store.from_tables(spark, data_dir)
    tags, countries, languages = store.datasets(LANGUAGE_TAGS, COUNTRIES, LANGUAGES)
    language_names = store.view(languages).selectExpr(
        "alpha2 as langtype", "left(english, 30) as lang_name"
    )
    joined = lookup_join(
        _join_tags_with_countries(store, tags, countries),
        language_names,
        ["langtype"],
        spread_by=ROW_LOCATION_COLUMNS,
    )
    enriched_tags = joined.selectExpr(
        *ROW_LOCATION_COLUMNS,
        "lang",
        "defs",
        "lang_name",
        "official_name_en as country_name",
    )
    return sort_with_rank(
        enriched_tags, "sort_rank", "lang", ROW_LOCATION_COLUMNS
    ).drop(*ROW_LOCATION_COLUMNS)


def sql_over_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by state and year in one SQL query using typed views, a catalog view and SQL functions."""
    store = Store.from_tables(spark, data_dir)
    return store.sql(
        PAYMENTS_BY_STATE_AND_YEAR_SQL, payments_id=store.dataset(PAYMENTS).dataset_id
    )


def sql_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report budget, population and postal-code coverage per state in one SQL query over raw rows and a typed view."""
    return Store.from_tables(spark, data_dir).sql(STATE_REPORT_SQL)


def dataset_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows for three dataset lookups: by URN, by name and namespace, and by an unknown URN."""
    store = Store.from_tables(spark, data_dir)
    datasets_by_lookup = {
        "by_urn": store.find(BUDGET),
        "by_name": store.find("age_counts", namespace="census"),
        "unknown": store.find("Fiscal:Budget"),
    }
    selections = [
        rows.get_raw_rows(store.chunks, dataset).select(
            F.lit(lookup).alias("lookup"), "*"
        )
        for lookup, dataset in datasets_by_lookup.items()
    ]
    return reduce(DataFrame.unionByName, selections)


def rows_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each array-of-arrays chunk into rows; other layouts produce an error object."""
    store = Store.from_tables(spark, data_dir)
    return rows.unpack_arrays(store.chunks, store.catalog)


def rows_with_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's rows, preceded by a header row of its original field names."""
    store = Store.from_tables(spark, data_dir)
    return rows.rows_after_header(store.chunks, store.catalog)


def rows_as_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's rows as JSON objects keyed by its original field names."""
    store = Store.from_tables(spark, data_dir)
    return rows.rows_as_objects(store.chunks, store.catalog)


def rows_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each dataset's rows into JSON arrays of up to 1,000 rows."""
    store = Store.from_tables(spark, data_dir)
    return rows.pack_rows(store.chunks, store.catalog)


def rows_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each chunk with its dataset and namespace metadata."""
    store = Store.from_tables(spark, data_dir)
    return rows.chunks_with_metadata(store.chunks, store.catalog, store.namespaces)


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's primary key as a single string, for all datasets that define a key."""
    store = Store.from_tables(spark, data_dir)
    return validation.build_key_strings(store.chunks, store.catalog)


def canonic_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each canonical dataset with the linked datasets that share its field types."""
    store = Store.from_tables(spark, data_dir)
    return links.canonic_unions(store.chunks, store.catalog)
