from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tabsheaf.llm.mixing import MixConfig, mix_sources, plan_mix, assign_cyclic_weights
from tabsheaf.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)

RECIPE = MixConfig(scale=1.5, max_epochs=2)
SOURCES = ["hot", "hot", "hot", "Z", "a", "é", None]
ROWS = [
    *[
        (index, generate_text(index, index % 90), "en", SOURCES[index % 7])
        for index in range(400)
    ],
    *[(1000 + index, text, None, "odd") for index, text in enumerate(EDGE_CASE_TEXTS)],
    *[(2000, "the  same\trow again", "en", "repeated")] * 7,
    (None, "no id at all", "en", "a"),
    (3000, None, "en", "wordless"),
]


def compute_targets_by_redistribution(sizes, weights, config):
    targets, remaining_budget, pending_sources = (
        {},
        Fraction(config.scale) * sum(sizes.values()),
        set(sizes),
    )
    while pending_sources:
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(weights[name] for name in pending_sources)
            for source in pending_sources
        }
        caps = {source: config.max_epochs * sizes[source] for source in pending_sources}
        caps = {
            source: cap for source, cap in caps.items() if allocations[source] > cap
        }
        targets |= caps or allocations
        remaining_budget, pending_sources = (
            remaining_budget - sum(caps.values()),
            pending_sources - targets.keys(),
        )
    return targets


@pytest.fixture(scope="module")
def targets():
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(words_of(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    return compute_targets_by_redistribution(
        sizes,
        {source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)},
        RECIPE,
    )


def test_plan_meets_exact_source_budgets_regardless_of_partitioning(
    spark, configure, targets
):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ROWS), "target", "taken", "weight", "origin"
    )
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    plan_rows = plan_mix(docs_df, weights_df, RECIPE).collect()
    assert_same_rows(
        [(row.doc_id, row.size) for row in plan_rows],
        [(row[0], len(words_of(row[1]))) for row in ROWS],
    )
    rows_by_source = defaultdict(list)
    for row in sorted(plan_rows, key=lambda row: (row.key, -row.extra)):
        rows_by_source[row.source].append(row)
        assert (
            row.target == pytest.approx(targets[row.source])
            and row.taken <= 2 * row.size
        )
    for source, rows in rows_by_source.items():
        assert abs(sum(row.taken for row in rows) - targets[source]) <= 0.5
        extra_fractions = [row.extra / row.size for row in rows if row.size]
        assert (
            extra_fractions == sorted(extra_fractions, reverse=True)
            and sum(0 < fraction < 1 for fraction in extra_fractions) <= 1
        )

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(plan_mix(docs_df.repartition(5), weights_df, RECIPE), plan_rows)


def test_mix_word_counts_match_targets(spark, either_join, targets):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ROWS), "cut", "epochs", "extra"
    )
    mixed_df = mix_sources(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), RECIPE)
    assert mixed_df.columns == docs_df.columns
    original_texts = {row[0]: row[1] for row in ROWS}
    n_words = Counter()
    n_truncated = Counter()
    for row in mixed_df.collect():
        assert row.cut == "mine" and (original_texts[row.doc_id] or "").startswith(
            row.text or ""
        )
        n_words[row.source] += len(words_of(row.text))
        n_truncated[row.source] += row.text != original_texts[row.doc_id]
    assert all(
        abs(n_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert max(n_truncated.values()) == 1


def test_truncates_one_duplicate_row_and_drops_unweighted_source(spark):
    docs_df = make_documents_df(
        spark, [(1, " a\tb  c d", "en", "x")] * 5 + [(2, "e f g h i j", "en", "y")]
    )
    mixed_df = mix_sources(
        docs_df,
        create_local_dataframe(spark, [("x", 1.0)], "source string, weight double"),
        MixConfig(scale=10 / 26),
    )
    assert sorted(row.text for row in mixed_df.collect()) == [
        " a\tb",
        " a\tb  c d",
        " a\tb  c d",
    ]


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_documents_df(spark, [])
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, [1])).collect() == []
