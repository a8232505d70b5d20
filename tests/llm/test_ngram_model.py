import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabsheaf.llm import count_filter
from tabsheaf.llm.count_filter import count_keys, map_with_counts
from tabsheaf.llm.ngram_model import fit_ngram_model, score_texts
from tabsheaf.llm.queries import text_likelihoods
from tabsheaf.llm.word_hashes import hash_words
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    split_lowercase_words,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)

END_TOKEN = " "


def get_ngrams(text, order):
    """Return the n-grams ending at each token, shortest first."""
    tokens = [END_TOKEN] * order + split_lowercase_words(text) + [END_TOKEN]
    return [
        [tuple(tokens[end - n : end + 1]) for n in range(order)]
        for end in range(order, len(tokens))
    ]


def compute_reference_scores(training_texts, rows, order):
    """Yield the expected `score_texts` rows, assuming the count filter has no false positives."""
    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in get_ngrams(text, order)
        for ngram in ngrams
    )
    denominator = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )

    def get_quantized_count(ngram):
        level = counts[ngram].bit_length()
        return level and (2 ** (level - 1) + 2**level - 1) / 2

    def compute_probability(ngrams):
        probability = min((get_quantized_count(ngrams[0]) + 1) / denominator, 1)
        for ngram in ngrams[1:]:
            context_count = get_quantized_count(
                (END_TOKEN,) if ngram[-2] == END_TOKEN else ngram[:-1]
            )
            probability += (
                0.5
                * (get_quantized_count(ngram) - context_count * probability)
                / (context_count + 20)
            )
        return probability

    for doc_id, text in rows:
        token_ngrams = get_ngrams(text, order)
        unigram_counts = [counts[ngrams[0]] for ngrams in token_ngrams]
        base_score = sum(log10((count + 1) / denominator) for count in unigram_counts)
        yield doc_id, len(unigram_counts), sum(
            map(bool, unigram_counts)
        ), base_score, sum(
            log10(compute_probability(ngrams)) for ngrams in token_ngrams
        )


@given(
    st.lists(
        st.none()
        | st.text("aAbé É\t\n\x0b\x00\x1c\xa0😀")
        | st.text("ab", min_size=60),
        min_size=1,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_words(pa.array(["cut off", *texts], pa.string())[1:])
    words_per_text = [split_lowercase_words(text) for text in texts]
    assert hashes.sizes.tolist() == list(map(len, words_per_text))
    all_words = [word for words in words_per_text for word in words]
    assert (
        len(set(zip(all_words, hashes.values)))
        == len(set(all_words))
        == len(set(hashes.values))
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 30, 0], ids=["broadcast", "routed"]
)
def test_count_filter_never_underestimates_and_rarely_overestimates(
    spark, max_broadcast_bytes
):
    counts = {f"w{i}": 3000 // i + 1 for i in range(1, 20_000)}
    words = [word for word, count in counts.items() for _ in range(count)]
    count_table = count_keys(
        make_texts_df(spark, [" ".join(words[offset::9]) for offset in range(9)]),
        hash_words,
        n_shards=7,
    )

    def build_output_batch(batch, keys, key_counts):
        return pa.record_batch(
            {"text": batch["text"], "level": key_counts.levels.astype(np.int32)}
        )

    probe_df = make_texts_df(spark, [f"w{i}" for i in range(1, 40_000)])
    levels_df = map_with_counts(
        probe_df,
        count_table,
        hash_words,
        build_output_batch,
        "text string, level int",
        max_broadcast_bytes=max_broadcast_bytes,
    )
    errors = [
        level - counts.get(word, 0).bit_length() for word, level in levels_df.collect()
    ]
    assert (
        len(errors) == 39_999
        and min(errors) == 0
        and np.mean(np.array(errors) > 0) < 0.02
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_with_and_without_broadcast(spark, order):
    training_texts = (
        [generate_text(seed, 200) for seed in range(40)]
        + EDGE_CASE_TEXTS[:-1]
        + ["one"]
    )
    rows = [
        *enumerate(
            [*training_texts, generate_text(99, 300), "never seen", EDGE_CASE_TEXTS[-1]]
        ),
        (None, "One"),
        (0, training_texts[0]),
    ]
    model = fit_ngram_model(make_texts_df(spark, training_texts), order)
    docs_df = with_conflicting_columns(make_texts_df(spark, rows), "score", "shard")

    def sort_by_doc_id(scores):
        return sorted(scores, key=lambda row: -1 if row[0] is None else row[0])

    actual = sort_by_doc_id(score_texts(docs_df, model).collect())
    expected = sort_by_doc_id(compute_reference_scores(training_texts, rows, order))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[3] for row in expected]
    )
    assert [row.score for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=0.02, abs=0.7
    )
    assert_same_rows(score_texts(docs_df, model, max_broadcast_bytes=0), actual)


def test_sharded_model_matches_reference_and_stores_unigrams_in_dedicated_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(count_filter, "_TEXT_BYTES_PER_SHARD", 1000)
    rows = list(enumerate(generate_text(seed, 200) for seed in range(40)))
    training_texts = [text for _, text in rows[:30]]
    model = fit_ngram_model(make_texts_df(spark, training_texts))
    unigram_shards = {
        row.shard for row in model.counts.shards.where("n_exact_keys > 0").collect()
    }
    assert (
        unigram_shards == set(range(model.counts.n_shards // 2))
        and len(unigram_shards) > 30
    )
    actual = sorted(
        score_texts(make_texts_df(spark, rows), model, max_broadcast_bytes=0).collect()
    )
    for row, (*exact_fields, score) in zip(
        actual, compute_reference_scores(training_texts, rows, 2), strict=True
    ):
        assert list(row[:4]) == pytest.approx(
            exact_fields
        ) and row.score == pytest.approx(score, rel=0.02)


def test_model_learns_word_order(spark):
    rng = random.Random(1)
    phrases = [generate_text(seed, 8) for seed in range(30)]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(51)]
    words = texts[-1].split()
    docs_df = make_texts_df(spark, [texts[-1], " ".join(rng.sample(words, len(words)))])
    original, shuffled = (
        score_texts(docs_df, fit_ngram_model(make_texts_df(spark, texts[:-1])))
        .orderBy("doc_id")
        .collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        original.score > 0.5 * original.base_score
        and shuffled.score < shuffled.base_score
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 30, 0], ids=["broadcast", "routed"]
)
def test_handles_empty_tables(spark, max_broadcast_bytes):
    model = fit_ngram_model(make_texts_df(spark, []))
    for texts, expected in (([], []), (["a b"], [(0, 3, 0, 0.0, 0.0)])):
        scores_df = score_texts(
            make_texts_df(spark, texts), model, max_broadcast_bytes=max_broadcast_bytes
        )
        assert scores_df.collect() == expected


def test_text_likelihoods_fits_on_training_folds_only(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows
    }
    training_texts = [text for doc_id, text in rows if not is_held_out[doc_id]]
    n_training_tokens = sum(
        len(split_lowercase_words(text)) + 1 for text in training_texts
    )
    actual = {row.doc_id: row for row in text_likelihoods(spark, sample_dir).collect()}
    for doc_id, n_doc_tokens, n_known, base_score, _ in compute_reference_scores(
        training_texts, rows, 1
    ):
        assert actual[doc_id][1:6] == (
            is_held_out[doc_id],
            n_doc_tokens,
            n_known,
            n_training_tokens,
            pytest.approx(base_score),
        )
