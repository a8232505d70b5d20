"""Check skew-resistant operations against reference implementations and inspect their physical plans."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tabsheaf.operators.similarity import find_similar_pairs
from tabsheaf.plans import graphs, intervals, joins, numbering, scratch, sizing
from tabsheaf.plans.edit_distance import edit_distance_join
from tabsheaf.storage.files import HadoopPath, path_of_uri
from tests.brute_force import bags, places
from tests.comparing import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third with the hot key 0 and some with a null key."""
    return spark.range(30_000).selectExpr(
        "id", "case when id % 3 = 0 then 0 when id % 11 != 0 then id % 100 end as key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (500, "e")],
        "key bigint, label string",
    )
    assert_same_rows(
        joins.salted_join(skewed, lookup_df, ["key"], how, spread_by=["id"]),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = joins.lookup_join(
        skewed, spark.range(100).toDF("key"), ["key"], spread_by=["id"]
    )
    partition_counts = Counter(
        row.task
        for row in joined_df.select(
            "key", F.spark_partition_id().alias("task")
        ).collect()
        if row.key == 0
    )
    assert max(partition_counts.values()) < partition_counts.total() / 2


def test_prefilter_applies_only_to_small_key_sets(spark, skewed):
    assert joins.prefilter_by_keys(skewed, spark.range(3), "id").count() == 3
    assert joins.prefilter_by_keys(skewed, spark.range(0), "id").isEmpty()
    assert joins.prefilter_by_keys(skewed, spark.range(5000), "id") is skewed


def test_fits_broadcast_uses_measured_size(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    df = spark.range(100_000)
    assert sizing.fits_broadcast(df.where("id < 10"))
    assert not sizing.fits_broadcast(df.where("id > 10"))


def test_group_totals_include_null_group(skewed, either_join):
    totals_df = joins.with_group_totals(
        skewed,
        ["key"],
        spread_by=["id"],
        n=(F.sum, F.lit(1)),
        first=(F.min, F.col("id")),
    )
    assert_same_rows(
        totals_df,
        skewed.selectExpr(
            "*", "count(*) over (partition by key)", "min(id) over (partition by key)"
        ),
    )


def test_prefix_sum_handles_dense_sparse_and_negative_positions(spark):
    rng = random.Random(1)
    positions = sorted(
        {
            *range(-1500, 1500),
            *(
                rng.getrandbits(bits) - 2**20
                for bits in range(10, 64)
                for _ in range(9)
            ),
        }
    )
    weights = [rng.randrange(5) for _ in positions]
    rows = [
        (group, *row)
        for group in "ab"
        for row in zip(positions, weights, accumulate(weights, initial=0))
    ]
    df = spark.createDataFrame(
        rows, "group string, position bigint, weight int, expected bigint"
    )
    result_df = numbering.with_prefix_sum(
        df, "total", weight=F.col("weight"), group=["group"], position="position"
    )
    assert result_df.where("total = expected").count() == len(rows)


def test_row_numbers_and_ranks_span_partitions(skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_rows = numbering.sort_with_rank(skewed, "rank", "key", ["id"]).collect()
    assert [row.rank for row in ranked_rows] == sorted(row.rank for row in ranked_rows)
    assert_same_rows(
        ranked_rows, skewed.selectExpr("*", "rank() over (order by key nulls last)")
    )
    assert (
        numbering.with_row_number(skewed, "place", ["id"], after=4)
        .where("place != id + 5")
        .isEmpty()
    )
    assert numbering.with_row_number(skewed.limit(0), "place", ["id"]).isEmpty()


def test_sort_with_rank_range_partitions_once(skewed):
    ranked_df = numbering.sort_with_rank(skewed, "rank", "key", ["id"])
    assert (
        ranked_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("rangepartitioning")
        == 1
    )


def test_fits_broadcast_rejects_large_join_of_small_inputs(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    single_key_df = spark.range(1000).selectExpr("id % 1 as key")
    assert sizing.fits_broadcast(single_key_df) and not sizing.fits_broadcast(
        single_key_df.join(single_key_df, "key")
    )


def test_find_terminal_nodes_handles_long_chains_and_cycles(spark):
    edges = [(n, n - 1 if n else None) for n in range(300)] + [
        (-1, -1),
        (-2, -3),
        (-3, -4),
        (-4, -2),
        (-5, -2),
    ]
    expected = [
        (node, 0, node) if node >= 0 else (node, None, None) for node, _ in edges
    ]
    assert_same_rows(
        graphs.find_terminal_nodes(spark.createDataFrame(edges, "node int, next int")),
        expected,
    )


def test_connected_components_handles_path_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(400), 400)
    components = [nodes[:250], nodes[250:252], nodes[252:]]
    edges = [
        edge for component in components[:2] for edge in zip(component, component[1:])
    ] + [(max(components[2]), node) for node in components[2]]
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        graphs.connected_components(spark.createDataFrame(edges * 2, "a int, b int")),
        expected,
    )


def test_range_join_matches_each_containing_interval_once(spark):
    rng = random.Random(1)
    points = sorted(
        {
            0,
            2**31 - 1,
            *(
                max(0, 16**level + offset)
                for level in range(8)
                for offset in (-1, 0, 1)
            ),
        }
    )
    points += [rng.getrandbits(bits) for bits in range(1, 32)]
    bounds = {(lo, hi) for lo in points for hi in points if lo < hi}
    joined_df = intervals.explode_point_tiles(
        spark.createDataFrame(set(points), "int"), "value"
    ).join(
        intervals.explode_interval_tiles(
            spark.createDataFrame(bounds, "lo int, hi int"), "lo", "hi"
        ),
        intervals.TILE_KEY,
    )
    expected = [
        (point, lo, hi)
        for point in set(points)
        for lo, hi in bounds
        if lo <= point < hi
    ]
    assert_same_rows(joined_df.select("value", "lo", "hi"), expected)


@pytest.mark.parametrize(
    ("max_distance", "crowding"), [(2, 1000), (2, 0.2), (1, 0), (3, 0.1)]
)
def test_edit_distance_join_matches_brute_force(spark, max_distance, crowding):
    rng = random.Random(1)
    probes, words = (
        {
            (rng.choice("xy"), "".join(rng.choices("ab🌾", k=rng.randint(1, 9))))
            for _ in range(150)
        }
        for _ in range(2)
    )
    input_dfs = [
        spark.createDataFrame(rows, "scope string, term string")
        for rows in (probes, words)
    ]
    distances = [
        (scope, a, b, places.edit_distance(a, b))
        for scope, a in probes
        for word_scope, b in words
        if scope == word_scope
    ]
    assert_same_rows(
        edit_distance_join(*input_dfs, max_distance, crowding),
        [row for row in distances if row[3] <= max_distance],
    )


@pytest.mark.parametrize(("threshold", "crowded"), [(0.8, 2), (0.5, 20)])
def test_similar_pairs_are_exact_when_buckets_are_split(spark, threshold, crowded):
    rng = random.Random(1)
    bags_by_id = {
        n: {
            e: rng.choice([1, 1, 2, 3, 30])
            for e in rng.sample("abcdefgh", rng.randint(1, 7))
        }
        for n in range(300)
    }
    bags_df = spark.createDataFrame(
        bags_by_id.items(), "bag_id bigint, bag map<string,bigint>"
    )
    assert_same_rows(
        find_similar_pairs(bags_df, threshold, 1, crowded),
        bags.similar_pairs(bags_by_id, threshold, 1),
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        scratch_file = HadoopPath(
            spark, path_of_uri(scratch.materialize(spark.range(3)).inputFiles()[0])
        )
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert scratch_file.exists() and scratch_file.path.startswith(
            HadoopPath(spark, checkpoint_dir).path
        )
    assert not scratch_file.exists()


def test_sorted_prefix_sum_continues_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, null, 'hot') as team", "id % 5 as weight"
    )
    totals, expected = Counter(), []
    for row_id, team, weight in df.collect():
        expected.append((row_id, team, weight, totals[team]))
        totals[team] += weight
    assert_same_rows(
        numbering.with_sorted_prefix_sum(
            df, "before", weight="weight", group="team", order=["id"]
        ),
        expected,
    )
