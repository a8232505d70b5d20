import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest

from tabsheaf.llm import top_k
from tabsheaf.llm.queries import nearest_embeddings
from tabsheaf.llm.top_k import SearchConfig, top_inner_products
from tabsheaf.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.made_up import with_conflicting_columns

SMALL_TILES = SearchConfig(k=5, vectors_per_band=300, queries_per_block=8)


def make_vectors_df(spark, rows, element_type="bigint"):
    df = create_local_dataframe(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )
    return with_conflicting_columns(df, "norm", "band", "score", "rank")


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def make_skewed_vectors(n_vectors):
    rng = np.random.default_rng(1)
    return (
        rng.normal(size=(n_vectors, 12))
        * np.geomspace(40, 2, 12)
        * rng.lognormal(size=(n_vectors, 1))
    )


@pytest.mark.parametrize("number", ["bigint", "double"])
def test_pruned_search_matches_brute_force(spark, number):
    vectors = make_skewed_vectors(2000)
    rows = list(
        enumerate(
            (
                vectors.astype(int) if number == "bigint" else np.round(vectors * 8) / 8
            ).tolist()
        )
    )
    queries_df, vectors_df = (
        make_vectors_df(spark, input_rows, number) for input_rows in (rows[::50], rows)
    )
    result_df = top_inner_products(queries_df, vectors_df, SMALL_TILES)
    assert_same_rows(result_df, brute_force_top_k(rows[::50], rows, 5))


def test_breaks_ties_by_lowest_id_and_allows_negative_scores(spark):
    rows = list(
        enumerate(
            np.random.default_rng(2).integers(0, 3, (1000, 3)).tolist()
            + [[2, 2, 2]] * 500
        )
    )[::-1]
    queries = [*rows[::100], (-1, [0, 0, 0]), (-2, [-5, -1, -1])]
    result_df = top_inner_products(
        make_vectors_df(spark, queries), make_vectors_df(spark, rows), SMALL_TILES
    )
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 5))


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [(vec_id, [2**30, vec_id % 7]) for vec_id in range(700)]
    result_df = top_inner_products(
        make_vectors_df(spark, rows[1:2]), make_vectors_df(spark, rows), SMALL_TILES
    )
    assert_same_rows(result_df, brute_force_top_k(rows[1:2], rows, 5))
    with pytest.raises(OverflowError):
        top_inner_products(*[make_vectors_df(spark, [(1, [2**40])])] * 2)


def test_bounds_prune_most_inner_products(monkeypatch):
    vectors = make_skewed_vectors(5000)
    product_counts = []
    original_products = top_k._products
    band = pa.table(
        {
            "vec_id": range(5000),
            "embedding": list(vectors),
            "norm": np.linalg.norm(vectors, axis=1),
        }
    )
    query_block = (
        band[:50]
        .append_column("query_no", [range(50)])
        .append_column("floor", [[-math.inf] * 50])
    )
    monkeypatch.setattr(
        top_k,
        "_products",
        lambda *args: product_counts.append(len(args[1])) or original_products(*args),
    )
    top_k._search_band(
        query_block,
        band,
        (np.linalg.svd(vectors, full_matrices=False).Vh.T, 4),
        10,
        True,
    )
    assert sum(product_counts) < 0.1 * 50 * 5000


def test_handles_edge_cases_and_skips_invalid_rows(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, []),
        (4, [0.5, 1.0, 7.0]),
    ]
    invalid_rows = [
        (None, [9.0, 9.0]),
        (5, None),
        (6, [9.0, None]),
        (7, [math.nan, 9.0]),
        (8, [-math.inf, 9.0]),
    ]
    vectors_df = make_vectors_df(spark, valid_rows + invalid_rows, "double")
    empty_df = make_vectors_df(spark, [], "double")
    expected = [
        (*row[:3], float(row[3]))
        for row in brute_force_top_k(dict(valid_rows).items(), valid_rows, 10)
    ]
    assert sorted(top_inner_products(vectors_df, vectors_df).collect()) == expected
    assert (
        top_inner_products(vectors_df, empty_df).collect()
        == top_inner_products(empty_df, vectors_df).collect()
        == []
    )


def test_nearest_embeddings_floors_components_and_skips_invalid_vectors(
    spark, tmp_path
):
    rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5, 1.0]),
        (100, [math.inf, 1.0]),
        (200, None),
        (3, [math.nan, 1.0]),
    ]
    create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<float>"
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert nearest_embeddings(spark, str(tmp_path)).collect() == [
        (0, 1, 1, 1024 * 512 - 1024)
    ]
