import re
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tabsheaf.llm.order_minhash import (
    CHARACTER_PATTERN,
    OrderMinHash,
    fingerprint_similarity,
    to_hex,
    with_fingerprint,
)
from tabsheaf.sources.tables import create_local_dataframe
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    get_executed_plan,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
    words_of,
)


def estimate_similarities(spark, pairs, minhash=OrderMinHash()):
    df = create_local_dataframe(spark, pairs, "a string, b string")
    return [
        row[0]
        for row in df.select(
            fingerprint_similarity(*map(minhash.fingerprint, (df.a, df.b)))
        ).collect()
    ]


def build_hash_lookup(spark, expression, schema, values):
    """Evaluate a Spark hash expression and return a mapping from each distinct input to its hash."""
    values = list(dict.fromkeys(values))
    return dict(
        zip(
            values,
            (
                row[0]
                for row in create_local_dataframe(spark, values, schema)
                .selectExpr(expression)
                .collect()
            ),
        )
    )


def test_slots_hash_lowest_ranked_kmer_occurrences_in_text_order(spark):
    minhash = OrderMinHash(k=2, n_picks=3, n_slots=16)
    texts = [
        generate_text(1, 300),
        generate_text(2, 200, ["a", "b"]),
        "la la la la la la",
        "just two",
        "one",
        "",
    ]
    kmers = [
        list(zip(words, words[1:])) or [(*words, None, None)[:2]]
        for words in map(words_of, texts)
    ]
    kmer_hashes = build_hash_lookup(
        spark,
        "xxhash64(a, b)",
        "a string, b string",
        [kmer for doc_kmers in kmers for kmer in doc_kmers],
    )

    def encode_occurrences(doc_kmers):
        counts = Counter()
        for kmer in doc_kmers:
            yield ((kmer_hashes[kmer] >> 32 << 32) + counts[kmer],)
            counts[kmer] += 1

    occurrence_keys = [list(encode_occurrences(doc_kmers)) for doc_kmers in kmers]
    ranks = build_hash_lookup(
        spark,
        "shiftrightunsigned(xxhash64(a), 32)",
        "a bigint",
        [key for doc_keys in occurrence_keys for key in doc_keys],
    )

    def select_slot_ranks(doc_keys, slot):
        ring_order = sorted(
            range(len(doc_keys)),
            key=lambda pos: (ranks[doc_keys[pos]] - slot * 2**28) % 2**32,
        )
        return (tuple(ranks[doc_keys[pos]] for pos in sorted((ring_order * 3)[:3])),)

    slot_inputs = [
        [select_slot_ranks(doc_keys, slot) for slot in range(16)]
        for doc_keys in occurrence_keys
    ]
    slot_hashes = build_hash_lookup(
        spark,
        "hash(a)",
        "a array<bigint>",
        [slot_ranks for doc_slots in slot_inputs for slot_ranks in doc_slots],
    )
    actual = (
        with_fingerprint(make_texts_df(spark, texts), minhash)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint for row in actual] == [
        [slot_hashes[slot_ranks] for slot_ranks in doc_slots]
        for doc_slots in slot_inputs
    ]


def test_similarity_decreases_with_edit_distance(spark):
    texts = [generate_text(seed, 400) for seed in range(10)]
    edit_counts = (0, 4, 20, 60, 200)
    similarities = estimate_similarities(
        spark,
        [
            (text, apply_random_edits(text, 1, n_edits))
            for n_edits in edit_counts
            for text in texts
        ],
    )
    means = [mean(similarities[start : start + 10]) for start in range(0, 50, 10)]
    assert means[0] == 1 and means[1] > 0.85 and means[-1] < 0.1
    assert means == sorted(set(means), reverse=True)


def test_order_and_frequency_affect_similarity_of_equal_kmer_sets(spark):
    words = [f"w{i}" for i in range(500)]
    pairs = [(" ".join(words), " ".join(reversed(words))), ("a b " * 10, "a b " * 300)]
    assert max(estimate_similarities(spark, pairs, OrderMinHash(k=1))) < 0.1


def test_long_texts_are_not_truncated(spark):
    prefix = generate_text(1, 50_000)
    [similarity] = estimate_similarities(
        spark,
        [
            (
                prefix + " " + generate_text(2, 50_000),
                prefix + " " + generate_text(3, 50_000),
            )
        ],
    )
    assert 0 < similarity < 0.5


def test_supports_character_kmers(spark):
    text = generate_text(1, 200).replace(" ", "")
    pairs = [(text, text[:500] + "?" + text[500:])]
    assert (
        estimate_similarities(
            spark, pairs, OrderMinHash(k=5, symbol=CHARACTER_PATTERN)
        )[0]
        > 0.8
    )
    assert estimate_similarities(spark, pairs) == [0]


def test_handles_edge_cases_and_duplicate_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (3, "one")]
    docs_df = with_conflicting_columns(make_texts_df(spark, rows), "fingerprint")
    result_df = with_fingerprint(docs_df)
    assert result_df.columns == docs_df.columns
    fingerprints = [
        row[0] for row in result_df.select(to_hex(F.col("fingerprint"))).collect()
    ]
    assert all(
        re.fullmatch("[0-9a-f]{512}", fingerprint) for fingerprint in fingerprints
    )
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[3] == fingerprints[-1] == fingerprints[-2]
    )
    assert len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    assert with_fingerprint(make_texts_df(spark, [])).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        with_fingerprint(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_rejects_invalid_parameters():
    with pytest.raises(ValueError):
        OrderMinHash(k=0)
