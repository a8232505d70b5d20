"""Predict field types with a model trained on the fields whose descriptors declare a type."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsheaf.functions.binding import let
from tabsheaf.models.features import field_traits, fit_tree, is_held_out, name_words
from tabsheaf.operators.catalog import list_fields
from tabsheaf.operators.profiles import FIELD
from tabsheaf.plans.scratch import materialize

# The types that can be predicted. The first is the fallback when there is no training data.
LABELS = [
    "string",
    "integer",
    "bigint",
    "year",
    "number",
    "float",
    "boolean",
    "date",
    "datetime",
    "time",
    "array",
    "object",
]

_NAME_BUCKETS = 128


def predict_field_types(chunks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the `declared_type`, `split` and `predicted_type` of each field that has values.

    A decision tree uses features from the field's cell values and the words in its name. It is fit on
    the 'train' split only; 'test' fields are held out, and 'unlabeled' fields declare no known type.
    """
    label = F.array_position(F.lit(LABELS), F.col("field_type")) - 1
    split = F.when(
        label >= 0, F.when(is_held_out(F.col("urn")), "test").otherwise("train")
    ).otherwise("unlabeled")
    fields = materialize(
        list_fields(catalog)
        .join(field_traits(chunks, catalog), FIELD)
        .select(
            *FIELD,
            "field_type",
            "traits",
            name_words(F.col("field_name")).alias("words"),
            label.alias("label"),
            split.alias("split"),
        )
    )
    examples = fields.withColumn(
        "features", array_to_vector(F.concat("traits", _hash_features(F.col("words"))))
    )
    model = fit_tree(examples.where("split = 'train'"), FIELD, max_depth=12)
    predictions = (
        model.transform(examples)
        if model
        else fields.withColumn("prediction", F.lit(0))
    )
    return predictions.select(
        *FIELD,
        F.col("field_type").alias("declared_type"),
        "split",
        F.lit(LABELS)[F.col("prediction").cast("int")].alias("predicted_type"),
    )


def _hash_features(words: Column) -> Column:
    """Apply binary feature hashing: each bucket is 1.0 if any word hashes to it, otherwise 0.0."""
    buckets = F.sequence(F.lit(0), F.lit(_NAME_BUCKETS - 1))
    return let(
        F.transform(words, lambda word: F.pmod(F.hash(word), F.lit(_NAME_BUCKETS))),
        lambda word_buckets: F.transform(
            buckets,
            lambda bucket: F.array_contains(word_buckets, bucket).cast("double"),
        ),
    )


def compute_type_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the test split's field count and accuracy per declared type, plus an overall row with a null type."""
    is_correct = (F.col("predicted_type") == F.col("declared_type")).cast("int")
    test_results = predictions.where("split = 'test'").select(
        "declared_type", is_correct.alias("is_right")
    )
    return test_results.rollup("declared_type").agg(
        F.count("*").alias("n_fields"), F.avg("is_right").alias("accuracy")
    )
