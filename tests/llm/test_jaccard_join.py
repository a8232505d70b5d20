import random
from fractions import Fraction
from itertools import combinations

import pytest

from tabsheaf.llm import jaccard_join
from tabsheaf.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    split_lowercase_words,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)


def get_shingles(text, width):
    words = split_lowercase_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets, threshold):
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        if shingles_a & shingles_b and (
            jaccard := Fraction(
                len(shingles_a & shingles_b), len(shingles_a | shingles_b)
            )
        ) >= Fraction(str(threshold)):
            yield a, b, float(jaccard)


def compute_reference_groups(rows, similarity):
    shingle_sets = [get_shingles(text, similarity.width) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b, _ in brute_force_similar_pairs(shingle_sets, similarity.threshold):
        for member in (
            (merged := groups[a] | groups[b]) if groups[a] is not groups[b] else ()
        ):
            groups[member] = merged
    group_doc_ids = (
        [rows[member][0] for member in group if rows[member][0] is not None]
        for group in groups
    )
    return [
        (row[0], len(shingles), min(doc_ids, default=None))
        for row, shingles, doc_ids in zip(rows, shingle_sets, group_doc_ids)
    ]


@pytest.fixture(scope="module")
def rows():
    """Return documents covering near-threshold edits, a transitive chain, a dense cluster, boilerplate and a tiny vocabulary."""
    rng = random.Random(7)
    chain_words = generate_text("chain", 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two\n\nWORDS",
        "ünï ÜNÏ 😀\xa0x \x00 y",
    ]
    for seed in range(12):
        original = generate_text(seed, rng.randint(40, 200))
        texts += [
            apply_random_edits(original, seed * 10 + variant, rng.randint(0, 5))
            for variant in range(6)
        ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 150, 4)]
    texts += [
        apply_random_edits(generate_text("crowd", 150), variant, variant % 5)
        for variant in range(80)
    ]
    texts += [
        generate_text("banner", 60) + " " + generate_text(n_extra_words, n_extra_words)
        for n_extra_words in range(20)
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(120)]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 0.9), SimilarityConfig(5, 0.8), SimilarityConfig(2, 0.5)],
    ids=str,
)
def test_groups_match_brute_force_reference(spark, rows, similarity):
    rows = [
        *rows,
        rows[20],
        (None, rows[30][1]),
        (None, "all alone here"),
        (rows[40][0], "same id but other text"),
    ]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, rows), "node", "component_id", "digest", "text_hash"
    )
    assert_same_rows(
        find_near_duplicate_groups(docs_df, similarity),
        compute_reference_groups(rows, similarity),
    )


def test_groups_match_reference_with_broadcast_disabled(spark, configure, rows):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    groups_df = find_near_duplicate_groups(
        make_texts_df(spark, rows), SimilarityConfig(3, 0.9), max_broadcast_bytes=0
    )
    assert_same_rows(
        groups_df, compute_reference_groups(rows, SimilarityConfig(3, 0.9))
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, rows):
    set_id_by_shingles = {}
    for doc_id, text in sorted(rows):
        set_id_by_shingles.setdefault(
            get_shingles(text, 3), doc_id if split_lowercase_words(text) else None
        )
    set_ids = list(set_id_by_shingles.values())
    pairs_df, members_df = find_similar_pairs(
        make_texts_df(spark, rows), SimilarityConfig(3, 0.8)
    )
    assert_same_rows(
        pairs_df,
        [
            (set_ids[a], set_ids[b], jaccard)
            for a, b, jaccard in brute_force_similar_pairs(set_id_by_shingles, 0.8)
        ],
    )
    assert_same_rows(
        members_df,
        [(doc_id, set_id_by_shingles[get_shingles(text, 3)]) for doc_id, text in rows],
    )


def test_dense_clusters_near_threshold_avoid_all_pairs_verification(spark, monkeypatch):
    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    candidate_counts = []
    original_verify = jaccard_join._verified
    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    rows = list(
        enumerate(
            apply_random_edits(generate_text(n_edits, 150), variant, n_edits)
            for n_edits in (1, 2)
            for variant in range(400)
        )
    )
    groups_df = find_near_duplicate_groups(
        make_texts_df(spark, rows), SimilarityConfig(3, 0.9)
    )
    assert_same_rows(
        groups_df, compute_reference_groups(rows, SimilarityConfig(3, 0.9))
    )
    assert sum(candidate_counts) < 5 * len(rows)


def test_threshold_is_inclusive_and_exact(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("aabb", (90, 100, 89, 99))
    ]
    groups_df = find_near_duplicate_groups(
        make_texts_df(spark, texts), SimilarityConfig(1, 0.9)
    )
    assert_same_rows(groups_df, [(0, 90, 0), (1, 100, 0), (2, 89, 2), (3, 99, 3)])


def test_deduplication_keeps_one_row_per_group(spark, either_join):
    text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    expected_rows = [
        (1, text),
        (2, other_text),
        (2, "same id but other text"),
        (None, "no id"),
        (8, None),
        (8, None),
        (9, " "),
    ]
    duplicate_rows = [
        (5, apply_random_edits(text, 1, 2)),
        (None, text),
        (1, text),
        (2, other_text),
        (7, other_text.upper()),
    ]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, duplicate_rows + expected_rows), "identity", "leads"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected_rows)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_texts_df(spark, [])).collect() == []
