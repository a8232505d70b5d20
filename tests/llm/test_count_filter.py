import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabsheaf.llm import count_filter
from tabsheaf.llm.count_filter import MAX_BROADCAST_BYTES, count_keys, map_with_counts
from tabsheaf.llm.number_lists import pack, pack_deltas, unpack, unpack_deltas
from tabsheaf.llm.word_hashes import hash_words
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    split_lowercase_words,
    get_executed_plan,
    generate_text,
    make_texts_df,
)

NUMBERS = st.integers(0, 2**64 - 1)


def flatten_with_offsets(lists):
    return np.array(
        [number for sublist in lists for number in sublist], np.uint64
    ), np.cumsum([0, *map(len, lists)])


def keys_to_lists(keys):
    return [
        keys.values[start:end].tolist()
        for start, end in zip(keys.bounds, keys.bounds[1:])
    ]


def get_word_counts(corpus_df, docs_df, n_shards, max_broadcast_bytes):
    """For each document in `docs_df`, return the frequency of each of its words in `corpus_df`."""

    def build_output_batch(batch, keys, counts):
        count_lists = pa.ListArray.from_arrays(
            keys.bounds.astype(np.int32), counts.exact
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "counts": count_lists})

    count_table = count_keys(
        corpus_df, hash_words, n_shards, is_exact=lambda keys: np.ones(len(keys), bool)
    )
    schema = "doc_id bigint, counts array<bigint>"
    return map_with_counts(
        docs_df,
        count_table,
        hash_words,
        build_output_batch,
        schema,
        max_broadcast_bytes=max_broadcast_bytes,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(NUMBERS, max_size=5), max_size=6), st.integers(0, 2))
def test_packed_lists_round_trip_after_slicing(lists, n_skipped):
    assert (
        keys_to_lists(unpack(pack(*flatten_with_offsets(lists))[n_skipped:]))
        == lists[n_skipped:]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(NUMBERS, min_size=1, max_size=5).map(sorted), max_size=6))
def test_delta_encoded_lists_round_trip_after_reordering(lists):
    assert (
        keys_to_lists(unpack_deltas(pack_deltas(*flatten_with_offsets(lists))[::-1]))
        == lists[::-1]
    )


def test_shard_aggregation_uses_bounded_memory_for_hot_keys(monkeypatch):
    monkeypatch.setattr(count_filter, "_KEYS_PER_RUN", 1000)
    keys = np.tile(np.array([7, 2**63], np.uint64), 500)
    offsets = np.arange(0, 1001, 2)
    runs_batch = pa.record_batch(
        {"keys": pack_deltas(keys, offsets), "counts": pack(np.full(1000, 3), offsets)}
    )
    tracemalloc.start()
    distinct_keys, counts = count_filter._aggregate_runs(
        runs_batch for _ in range(1000)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (distinct_keys.tolist(), counts.tolist()) == ([7, 2**63], [1_500_000] * 2)
    assert peak_bytes < 1 << 20


def test_run_counting_peak_memory_is_below_input_size():
    rare_keys = np.arange(900_000, dtype=np.uint64) << 44
    hot_keys = np.full(100_000, 2**63, np.uint64)
    run = np.random.default_rng(0).permutation(np.concatenate([rare_keys, hot_keys]))
    expected = np.unique(run, return_counts=True)
    np.testing.assert_equal(
        count_filter._aggregate_runs(count_filter._count_and_pack_run(run.copy(), 5)),
        expected,
    )
    tracemalloc.start()
    shards = {
        shard
        for batch in count_filter._count_and_pack_run(run, 5)
        for shard in batch["shard"].to_pylist()
    }
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert shards == set(range(5))
    assert peak_bytes < run.nbytes


@pytest.mark.parametrize(
    "max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "routed"]
)
def test_counts_are_correct_with_more_shards_than_keys(
    spark, configure, monkeypatch, max_broadcast_bytes
):
    """A small Arrow batch size splits a shard's rows across batches, and unseen words trigger lookups in empty shards."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(count_filter, "_TEXT_BYTES_PER_BLOCK", 4000)
    corpus = [*EDGE_CASE_TEXTS, *(generate_text(seed, 20) for seed in range(30))]
    texts = [*corpus, "these were never seen"]
    expected_counts = Counter(
        word for text in corpus for word in split_lowercase_words(text)
    )
    result_df = get_word_counts(
        make_texts_df(spark, corpus),
        make_texts_df(spark, texts),
        5000,
        max_broadcast_bytes,
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, [expected_counts[word] for word in split_lowercase_words(text)])
            for doc_id, text in enumerate(texts)
        ],
    )


def test_routed_lookup_shuffles_texts_once_and_handles_no_keys(spark):
    result_df = get_word_counts(
        make_texts_df(spark, ["some words"]),
        make_texts_df(spark, [None, ""]),
        3,
        max_broadcast_bytes=0,
    )
    assert sorted(map(tuple, result_df.collect())) == [(0, []), (1, [])]
    assert any(
        "ReusedExchange" in line and "text#" in line
        for line in get_executed_plan(result_df).splitlines()
    )
