"""Hierarchical language identification: predict the family first, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed byte n-grams of the
whole text. A classifier that only separates two closely related languages can devote all its
weights to their differences. Each classifier is trained in its own task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsheaf.llm.corpus import wrap_row_in_struct
from tabsheaf.llm.workers import (
    flatten_bytes,
    pad_texts,
    prepare_workers,
    slice_text_batches,
    tidy,
)
from tabsheaf.sources.tables import create_local_dataframe

UNDETERMINED = "und"
# ISO 639-1 codes of related languages. Any other label is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}
MAX_MODEL_BYTES = 256 << 20

_LETTER_PATTERN = r"\p{L}"
_FEATURE_BITS = 13
_N_FEATURES = 1 << _FEATURE_BITS
# An odd hash multiplier for each n-gram length in bytes.
_NGRAM_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
# Map ASCII digits, punctuation and whitespace to a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_ROWS_PER_SLICE = 256
_BYTES_PER_BATCH = 1 << 18
# A text on the SVM margin gets a confidence of about 98%.
_MARGIN_SCALE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of classes, in `combinations` order; a positive margin favours the first class."""

    n_contestants: int
    weights: np.ndarray

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's class with the most votes and the confidence of its smallest margin, which also breaks ties."""
        margins = np.einsum("rf,mf->mr", features, self.weights)
        votes = np.zeros((self.n_contestants, len(features)))
        min_margins = np.full(votes.shape, np.inf)
        for (first, second), margin in zip(
            combinations(range(self.n_contestants), 2), margins
        ):
            for class_id, class_margin in ((first, margin), (second, -margin)):
                votes[class_id] += class_margin > 0
                min_margins[class_id] = np.minimum(min_margins[class_id], class_margin)
        confidence = (1 + np.tanh(_MARGIN_SCALE * min_margins / 2)) / 2
        predictions = np.argmax(votes + confidence / 2, axis=0)
        return predictions, confidence[predictions, np.arange(len(features))]


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages grouped by family, a family classifier and one language classifier per family."""

    families: list[list[str]]
    between: OneVsOneClassifier
    within: list[OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rows = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if len(rows) and self.families:
            features = _extract_features(texts.take(rows))
            families, family_scores = self.between.play(features)
            for family in np.unique(families):
                family_mask = families == family
                languages, language_scores = self.within[family].play(
                    features[family_mask]
                )
                labels[rows[family_mask]] = np.array(self.families[family], object)[
                    languages
                ]
                scores[rows[family_mask]] = family_scores[family_mask] * language_scores
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang", "score"]
        )


def fit_language_model(
    labelled_docs: DataFrame,
    samples_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a model on `(text, lang)`, using at most `samples_per_language` distinct whole texts per language.

    Texts are sampled by hash. Rows with no label or no letters are ignored; if no rows remain,
    the model has no languages. Raises `ValueError` if the model would exceed `MAX_MODEL_BYTES`;
    group languages into families to reduce its size.
    """
    spark = labelled_docs.sparkSession
    valid_docs = labelled_docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    valid_docs = valid_docs.select("lang", "text", F.xxhash64("text").alias("key"))
    max_classifiers = MAX_MODEL_BYTES // (4 * _N_FEATURES)
    text_counts = dict(
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct("key"))
        .take(max_classifiers + 2)
    )

    family_by_language = {
        code: (name, True) for name, codes in families.items() for code in codes
    }
    grouped: dict[tuple[str, bool], list[str]] = {}
    for language in sorted(text_counts):
        grouped.setdefault(
            family_by_language.get(language, (language, False)), []
        ).append(language)
    # A class is a list of languages: a whole family in the first class set, a single language in the others.
    class_sets = [
        list(grouped.values()),
        *([[language] for language in family] for family in grouped.values()),
    ]
    n_classifiers = [len(classes) * (len(classes) - 1) // 2 for classes in class_sets]
    if sum(n_classifiers) > max_classifiers:
        raise ValueError(
            f"{len(text_counts)} or more languages in {len(grouped)} families need too large a model"
        )

    weights = np.zeros((sum(n_classifiers), _N_FEATURES), np.float32)
    if len(weights):
        prepare_workers(spark)
        class_pairs = [
            pair for classes in class_sets for pair in combinations(classes, 2)
        ]
        for classifier_id, weight_bytes in _train_classifiers(
            _sample_per_language(valid_docs, text_counts, samples_per_language),
            class_pairs,
        ).collect():
            weights[classifier_id] = np.frombuffer(weight_bytes, np.float32)
    family_classifier, *language_classifiers = map(
        OneVsOneClassifier,
        map(len, class_sets),
        np.split(weights, np.cumsum(n_classifiers)[:-1]),
    )
    return LanguageModel(class_sets[0], family_classifier, language_classifiers)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1 to every row, replacing any existing columns with those names.

    Only `text` is read, so equal texts get equal results. A text that is null or has no letters is
    labelled `und` with score 0, as is every text if the model has no languages. No shuffle is required.
    """
    row = (
        F.col("row")
        .withField("lang_pred", F.col("guess.lang"))
        .withField("score", F.col("guess.score"))
    )
    return (
        wrap_row_in_struct(docs, guess=_language_prediction(docs, model))
        .select(row.alias("row"))
        .select("row.*")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least `min_score`.

    A model with no languages cannot score texts, so every text containing a letter is kept.
    """
    if not model.families:
        return docs.where(F.col("text").rlike(_LETTER_PATTERN))
    predictions = wrap_row_in_struct(docs, guess=_language_prediction(docs, model))
    return predictions.where(
        (F.col("guess.lang") != UNDETERMINED) & (F.col("guess.score") >= min_score)
    ).select("row.*")


def _language_prediction(docs: DataFrame, model: LanguageModel) -> Column:
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches(
            [pa.record_batch({"text": texts})], max_rows=_ROWS_PER_SLICE
        )
        return pa.concat_arrays(
            [broadcast_model.value.predict(batch["text"]) for batch in batches]
        )

    return F.arrow_udf(predict, "lang string, score double")("text")


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the L2-normalized square roots of each text's hashed n-gram counts."""
    data, bounds = flatten_bytes(pad_texts(pc.utf8_lower(texts), " ", "   "))
    byte_windows = np.ndarray(
        len(data) - 3,
        "<u4",
        data.tobytes().translate(_BYTE_NORMALIZATION_TABLE),
        strides=(1,),
    )
    counts = np.zeros((len(texts), _N_FEATURES), np.float32)
    for row, (start, end) in enumerate(zip(bounds.tolist(), (bounds[1:] - 3).tolist())):
        for offset in range(start, end, _BYTES_PER_BATCH):
            feature_indices = _hash_ngrams(
                byte_windows[offset : min(offset + _BYTES_PER_BATCH, end)].copy()
            )
            counts[row] += np.bincount(
                feature_indices.ravel(), minlength=_N_FEATURES
            ).astype(np.float32)
    counts[:, _hash_ngrams(np.frombuffer(b"    ", "<u4")).ravel()] = 0
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def _hash_ngrams(byte_windows: np.ndarray) -> np.ndarray:
    feature_indices = np.empty((len(_NGRAM_MULTIPLIERS), len(byte_windows)), np.uint16)
    for row, (length, multiplier) in enumerate(_NGRAM_MULTIPLIERS.items()):
        feature_indices[row] = (
            byte_windows & (1 << 8 * length) - 1
        ) * multiplier >> 32 - _FEATURE_BITS
    return feature_indices


def _sample_per_language(
    docs: DataFrame, text_counts: Mapping[str, int], max_samples: int
) -> DataFrame:
    """Return `(lang, key, features)` for the texts with the smallest hash keys in each language.

    A pre-filter on the key leaves about twice `max_samples` per language, so only those rows are shuffled and ranked.
    """

    @tidy
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, max_rows=_ROWS_PER_SLICE):
            features = [
                row.tobytes()
                for row in _extract_features(batch["text"]).astype(np.float16)
            ]
            yield pa.record_batch(
                {"lang": batch["lang"], "key": batch["key"], "features": features}
            )

    sample_fractions = [
        (language, 2 * max_samples / max(n, 1)) for language, n in text_counts.items()
    ]
    return (
        docs.join(
            F.broadcast(
                create_local_dataframe(
                    docs.sparkSession, sample_fractions, "lang string, share double"
                )
            ),
            "lang",
        )
        .where(F.col("key") / 2.0**64 + 0.5 <= F.col("share"))
        .dropDuplicates(["lang", "key"])
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("key"))
        )
        .where(F.col("place") <= max_samples)
        .mapInArrow(featurize, "lang string, key bigint, features binary")
    )


def _train_classifiers(
    sample: DataFrame, class_pairs: Sequence[tuple[list[str], list[str]]]
) -> DataFrame:
    assignments = [
        (language, classifier_id, label)
        for classifier_id, pair in enumerate(class_pairs)
        for class_languages, label in zip(pair, (1, -1))
        for language in class_languages
    ]

    @tidy
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for row in (row for batch in batches for row in batch.to_pylist()):
            classifier_id = row["machine"]
            features = np.frombuffer(row["features"], np.float16)
            nonzero_indices = np.flatnonzero(features).astype(np.uint16)
            examples.append(
                (
                    row["key"],
                    row["sign"],
                    nonzero_indices,
                    features[nonzero_indices].astype(np.float32),
                )
            )
        _, labels, indices, values = zip(
            *sorted(examples, key=lambda example: example[:2])
        )
        weights = _fit_linear_svm(indices, values, np.array(labels))
        yield pa.record_batch(
            {
                "machine": pa.array([classifier_id], pa.int32()),
                "weights": [weights.tobytes()],
            }
        )

    training_data = sample.join(
        create_local_dataframe(
            sample.sparkSession, assignments, "lang string, machine int, sign int"
        ),
        "lang",
    )
    return training_data.groupBy("machine").applyInArrow(
        train, "machine int, weights binary"
    )


def _fit_linear_svm(
    indices: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    labels: np.ndarray,
    cost: float = 2.0,
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Errors on the minority class cost more, which balances the two classes. Rows are L2-normalized
    and arrive in hash order, so they need no random shuffling. Each row is a sparse vector given by
    its non-zero `values` and their `indices`.
    """
    diagonal = {label: np.mean(labels == label) / cost for label in (1, -1)}
    weights = np.zeros(_N_FEATURES, np.float32)
    duals = [0.0] * len(labels)
    for _ in range(20):
        max_step = 0.0
        for row, label in enumerate(labels.tolist()):
            gradient = (
                label * float(weights.take(indices[row]) @ values[row])
                - 1
                + diagonal[label] * duals[row]
            )
            if step := float(max(-gradient / (1 + diagonal[label]), -duals[row])):
                duals[row] += step
                weights[indices[row]] += step * label * values[row]
                max_step = max(max_step, abs(step))
        if max_step < 0.01:
            break
    return weights
