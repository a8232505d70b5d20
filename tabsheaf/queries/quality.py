"""Data quality queries: validation, assertions and profiling of the stored data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsheaf.functions.sql import find_referenced_functions, register_functions
from tabsheaf.operators import assertions, discovery, keys, profiles, validation
from tabsheaf.operators.assertions import Rule
from tabsheaf.queries.common import (
    CITIES,
    CITY_SYNONYMS,
    COUNTRIES,
    LANGUAGE_TAGS,
    PAYMENTS,
    STATES,
)
from tabsheaf.sources.tables import ASSERT_RUNS, read_table
from tabsheaf.store import Store

# Child dataset -> (parent dataset, {child column: parent column}).
FOREIGN_KEYS = {
    LANGUAGE_TAGS: (COUNTRIES, {"territory": "iso3166_1_alpha_2"}),
    STATES: (COUNTRIES, {"country": "iso3166_1_alpha_2"}),
    CITIES: (STATES, {"state": "subdivision"}),
    CITY_SYNONYMS: (CITIES, {"state": "state", "lexlabel": "lexlabel"}),
}

PAYMENT_RULES = (
    Rule("1.1", "payment_id is not null", "payments without an id", pgroup="keys"),
    Rule("1.2", "paid_at is not null", "payments without a time", pgroup="keys"),
    Rule(
        "2.1",
        "amount >= 0",
        "negative or missing amounts",
        pgroup="amounts",
        is_warning=True,
    ),
    Rule(
        "2.2",
        "settled is not true or amount is not null",
        "settled payments without an amount",
        pgroup="amounts",
    ),
    Rule(
        "3.1",
        "tags is null or size(tags) <= 100",
        "payments with over 100 tags",
        "tag lists are short",
    ),
)

# Runs can be skewed toward one dataset, so avoid collecting all of its bags into one list. Count
# identical bags first, pre-aggregate the distinct ones in 256 hash buckets, then merge the partial results.
FAILURE_HISTORY_SQL = """
with runs as (
    select dataset_id, ran_at, run_id, assert_list, bag_json(bag_of(assert_items(assert_list).pgroup)) as failures
    from {assert_runs}
    where assert_items(assert_list) is not null
), distinct_bags as (
    select dataset_id, failures, count(*) as n_runs, max(struct(ran_at, run_id, assert_list, failures)) as latest
    from runs
    group by dataset_id, failures
), weighed as (
    select *, parse_bag(failures) as bag, bag_scale(parse_bag(failures), n_runs) as total from distinct_bags
), lanes as (
    select dataset_id, sum(n_runs) as n_runs, max(latest) as latest,
           collect_list(bag) as bags, collect_list(total) as totals
    from weighed
    group by dataset_id, pmod(xxhash64(failures), 256)
), folded as (
    select *, bag_intersect_all(bags) as always, bag_union_all(bags) as worst, bag_sum_all(totals) as total from lanes
), datasets as (
    select dataset_id, sum(n_runs) as n_runs, max(latest) as latest,
           collect_list(always) as always, collect_list(worst) as worst, collect_list(total) as total
    from folded
    group by dataset_id
)
select dataset_id, n_runs,
       bag_json(bag_intersect_all(always)) as always_bag,
       bag_json(bag_union_all(worst)) as worst_bag,
       bag_json(bag_sum_all(total)) as total_bag,
       latest.run_id,
       bag_is_sub_all(parse_bag(latest.failures), always) as at_best,
       assert_report(latest.assert_list) as report
from datasets
"""


def _read_chunks_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    store = Store.from_tables(spark, data_dir)
    return store.chunks, store.catalog


def validate_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each dataset has rows and that they match its layout. Return the findings with their codes."""
    return validation.check_structure(*_read_chunks_and_catalog(spark, data_dir))


def validate_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values of every declared primary key."""
    return validation.find_duplicate_keys(*_read_chunks_and_catalog(spark, data_dir))


def validate_cell_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that their dataset's typed view cannot cast to the declared type."""
    return validation.find_type_mismatches(*_read_chunks_and_catalog(spark, data_dir))


def validate_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find `FOREIGN_KEYS` values with no matching parent row; `value_2` is '' for a single-column key."""
    store = Store.from_tables(spark, data_dir)
    datasets = {
        dataset.urn: dataset for dataset in store.datasets(COUNTRIES, *FOREIGN_KEYS)
    }

    def find_orphan_keys(child_urn: str) -> DataFrame:
        parent_urn, column_mapping = FOREIGN_KEYS[child_urn]
        orphans = validation.find_orphans(
            store.view(datasets[child_urn], *column_mapping),
            store.view(datasets[parent_urn], *column_mapping.values()),
            column_mapping,
        )
        first_col, second_col, *_ = *map(F.col, column_mapping), F.lit("")
        return orphans.select(
            F.lit(child_urn).alias("child_urn"),
            first_col.alias("value_1"),
            second_col.alias("value_2"),
            "n_rows",
        )

    return reduce(DataFrame.unionByName, map(find_orphan_keys, FOREIGN_KEYS))


def assert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every rule that a dataset declares in the catalog."""
    return assertions.check_declared_rules(*_read_chunks_and_catalog(spark, data_dir))


def assert_view_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the arbitrary SQL predicates in `PAYMENT_RULES` against the typed payments view."""
    return assertions.check_rules(
        Store.from_tables(spark, data_dir).view(PAYMENTS), PAYMENT_RULES
    )


def assert_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warnings and errors in the stored assertion lists."""
    return assertions.expand_lists(read_table(spark, data_dir, ASSERT_RUNS))


def assert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each dataset's latest assertion list as two text reports: all results and failures only."""
    return assertions.latest_runs(read_table(spark, data_dir, ASSERT_RUNS)).select(
        "dataset_id",
        "run_id",
        assertions.report_text(F.col("assert_list"), show_all=True).alias("report_all"),
        assertions.report_text(F.col("assert_list")).alias("report_failures"),
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's structure findings as a storable assertion list, with a text report of its failures."""
    findings = validate_structure(spark, data_dir).withColumn(
        "pgroup", F.lit("structure")
    )
    assertion_lists = assertions.to_assertion_lists(findings, order="code")
    return assertion_lists.withColumn(
        "report", assertions.report_text(F.col("assert_list"))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column: null count, distinct count, lengths, numeric range and most frequent value."""
    return profiles.profile_columns(*_read_chunks_and_catalog(spark, data_dir))


def approx_field_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column."""
    return profiles.estimate_distinct(*_read_chunks_and_catalog(spark, data_dir))


def approx_field_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of every numeric column."""
    return profiles.estimate_quantiles(*_read_chunks_and_catalog(spark, data_dir))


def duplicate_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets that were loaded more than once."""
    return discovery.find_duplicate_datasets(*_read_chunks_and_catalog(spark, data_dir))


def join_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate join keys: string columns with at least 90% of their distinct values in another dataset's key."""
    return discovery.find_join_keys(*_read_chunks_and_catalog(spark, data_dir))


def primary_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each dataset's one- and two-field candidate keys and flag whether they match the declared primary key."""
    return keys.discover_keys(*_read_chunks_and_catalog(spark, data_dir))


def sql_assert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and total failures per check group across each dataset's runs, in one SQL statement."""
    register_functions(spark, find_referenced_functions(FAILURE_HISTORY_SQL))
    return spark.sql(
        FAILURE_HISTORY_SQL, assert_runs=read_table(spark, data_dir, ASSERT_RUNS)
    )
