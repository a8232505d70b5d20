"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

A text is tokenized into its words, with A-Z lowercased, plus one end token. A null or empty text has
only the end token. Tokens are identified by 63-bit hashes. Higher-order n-grams exist only in the
filter, so they get short keys, whose length grows with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabsheaf.llm.count_filter import (
    MAX_BROADCAST_BYTES,
    KeyCounts,
    CountTable,
    count_keys,
    map_with_counts,
    estimate_shard_count,
    short_key_mask,
)
from tabsheaf.llm.word_hashes import GOLDEN_GAMMA, HashKeys, hash_words, mix64

_END_TOKEN_HASH = np.uint64(GOLDEN_GAMMA >> 1)
_HIGH_BIT = 1 << 63
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class SmoothingConfig:
    """Jelinek-Mercer interpolation with a weight that grows with the context count.

    For a context seen `c` times, the higher-order n-gram gets the weight `max_weight * c / (c + half_count)`
    and the next lower order gets the remainder. Unigrams use add-one smoothing.
    """

    max_weight: float = 0.5
    half_count: float = 20.0


@dataclass(frozen=True)
class NgramModel:
    counts: CountTable
    order: int

    @property
    def n_tokens(self) -> int:
        return self.counts.exact_total

    @property
    def n_distinct_tokens(self) -> int:
        return self.counts.n_exact_keys


def fit_ngram_model(docs: DataFrame, order: int = 2) -> NgramModel:
    """Count every n-gram of up to `order` tokens in the `text` column, without pruning.

    Duplicate rows count separately. Empty input yields a model in which every text has probability 1.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    n_shards = 2 * estimate_shard_count(docs)
    key_fn = partial(_ngram_keys, order=order, n_shards=n_shards)
    return NgramModel(count_keys(docs, key_fn, n_shards, is_exact=_is_unigram), order)


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    smoothing: SmoothingConfig = SmoothingConfig(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return `n_tokens`, `n_known`, `base_score` and `score` for each `(doc_id, text)` row.

    `score` is the log10 probability of the whole text, using only the filter's quantised counts.
    `base_score` is its baseline: an add-one unigram model on exact counts. The exact counts also
    give `n_known`, the number of tokens seen in training. Every input row yields one output row,
    even if its id is null or duplicated; other columns are ignored.
    """
    score_fn = partial(
        _score_batch,
        denominator=model.n_tokens + model.n_distinct_tokens + 1,
        smoothing=smoothing,
    )
    return map_with_counts(
        docs.selectExpr("bigint(doc_id) as doc_id", "text"),
        model.counts,
        partial(_ngram_keys, order=model.order, n_shards=model.counts.n_shards),
        score_fn,
        _SCORES_SCHEMA,
        max_broadcast_bytes=max_broadcast_bytes,
    )


def _ngram_keys(texts: pa.Array, order: int, n_shards: int) -> HashKeys:
    """Return hash keys with one row per token and one column for each n-gram ending at that token.

    Unigrams map to the lower half of the shards, so that short keys are packed together.
    Texts are left-padded with end tokens, so the first context's count is the end token's count.
    """
    words = hash_words(texts)
    tokens = HashKeys(
        np.insert(words.values, words.bounds[1:], _END_TOKEN_HASH) >> 1,
        words.bounds + np.arange(len(words.bounds)),
    )
    columns = [tokens.values]
    ngram_hashes = tokens.values
    positions = tokens.places
    for lag in range(1, order):
        ngram_hashes = ngram_hashes * GOLDEN_GAMMA + np.where(
            positions >= lag, np.roll(tokens.values, lag), _END_TOKEN_HASH
        )
        columns.append(mix64(ngram_hashes) & short_key_mask(n_shards) | _HIGH_BIT)
    return HashKeys(np.stack(columns, axis=1), tokens.bounds)


def _is_unigram(keys: np.ndarray) -> np.ndarray:
    return keys < _HIGH_BIT


def _score_batch(
    batch: pa.RecordBatch,
    ngrams: HashKeys,
    counts: KeyCounts,
    denominator: int,
    smoothing: SmoothingConfig,
) -> pa.RecordBatch:
    doc_starts = ngrams.bounds[:-1]
    end_token_level = counts.levels[-1, 0]
    # Decode each frequency level as the mean of the counts in its range.
    count_by_level = np.append(0, (3 * 2.0 ** np.arange(63) - 1) / 2)

    levels = counts.levels[:, 0]
    probability = np.minimum((count_by_level[levels] + 1) / denominator, 1)
    for higher_order_levels in counts.levels.T[1:]:
        context_levels = np.roll(levels, 1)
        context_levels[doc_starts] = end_token_level
        # An n-gram cannot be more frequent than its subsequences; this cap removes most Bloom filter false positives.
        levels = np.minimum(higher_order_levels, np.minimum(levels, context_levels))
        context_counts = count_by_level[context_levels]
        weight_per_count = smoothing.max_weight / (
            context_counts + smoothing.half_count
        )
        probability = (
            weight_per_count * count_by_level[levels]
            + (1 - weight_per_count * context_counts) * probability
        )

    exact_counts = counts.exact[:, 0]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": ngrams.sizes,
            "n_known": np.add.reduceat(exact_counts > 0, doc_starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((exact_counts + 1) / denominator), doc_starts
            ),
            "score": np.add.reduceat(np.log10(probability), doc_starts),
        }
    )
