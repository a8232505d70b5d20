"""Test approximate and model-based queries against exact results and held-out labels."""

import json
import random
from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest
from tabsheaf.model import CATALOG, CHUNKS
from tabsheaf.operators.keys import discover_keys
from tabsheaf.queries import quality
from tests.awkward import descriptor
from tests.brute_force.quality import get_sorted_numeric_values
from tests.brute_force.tables import Tables
from tests.brute_force.values import drop_nulls
from tests.comparing import assert_result_types, assert_same_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def tables(request):
    return Tables(request.getfixturevalue(request.param))


def collect_by_field(spark, query, tables):
    result_df = query(spark, tables.folder)
    assert_result_types(query.__name__, result_df)
    return {row[:2]: row for row in result_df.collect()}


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    estimates = collect_by_field(spark, quality.approx_field_distinct, tables)
    assert len(estimates) == len(tables.all_fields())
    for dataset, field_pos, _ in tables.all_fields():
        values = drop_nulls(dataset.column(field_pos))
        row = estimates[dataset.dataset_id, field_pos]
        assert row.n_values == len(values) >= row.approx_distinct >= bool(values)
        assert row.approx_distinct == pytest.approx(len(set(values)), rel=0.03)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, tables):
    estimates = collect_by_field(spark, quality.approx_field_quantiles, tables)
    values_by_field = {
        (dataset.dataset_id, field_pos): values
        for dataset, field_pos, _ in tables.all_fields()
        if (values := get_sorted_numeric_values(dataset, field_pos))
    }
    assert estimates.keys() == values_by_field.keys()
    for field, values in values_by_field.items():
        n, tolerance = len(values), 0.01 * len(values) + 1
        assert estimates[field].n_values == n
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates[field][3:]):
            assert estimate in values
            assert (
                bisect_left(values, estimate) + 1 - tolerance
                <= quantile * n
                <= bisect_right(values, estimate) + tolerance
            )


def make_chunks_and_catalog(spark, datasets):
    """Build the chunks and catalog DataFrames from `(urn, fields, rows, catalog_overrides)` tuples."""
    catalog_rows = [
        {
            "dataset_id": dataset_id,
            "urn": urn,
            "ns_name": "",
            "dataset_name": "x",
            "layout": "tab-aoa",
            "info": json.dumps(descriptor(fields)),
        }
        | catalog_overrides
        for dataset_id, (urn, fields, _, catalog_overrides) in enumerate(datasets)
    ]
    chunk_rows = [
        (dataset_id, dataset_id, False, json.dumps(dataset[2]))
        for dataset_id, dataset in enumerate(datasets)
    ]
    return spark.createDataFrame(chunk_rows, CHUNKS.schema), spark.createDataFrame(
        catalog_rows, CATALOG.schema
    )


def make_datasets_with_copies(n_groups):
    """Build canonical datasets that share a schema, each followed by a copy linked via `sametypes_as`."""
    datasets = []
    for group_id in range(n_groups):
        rows = [[f"{group_id}-{n}", f"{n} of family {group_id}"] for n in range(20)]
        datasets += [
            (f"head {group_id}", "code,label", rows, {"is_canonic": True}),
            (
                f"copy {group_id}",
                "code,label",
                rows,
                {"sametypes_as": f"head {group_id}"},
            ),
        ]
    return datasets


def test_composite_keys_unique_in_sample_are_validated_on_all_rows(spark):
    rows = [[n // 20, n % 20, n % 20 if n else 1] for n in range(400)]
    keys_df = discover_keys(
        *make_chunks_and_catalog(spark, [("grid", "a,b,c", rows, {})]), trial_rows=10
    )
    assert_same_rows(keys_df, [(0, 1, 2, 400, False)])
