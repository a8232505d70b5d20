"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the
last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsheaf.llm.corpus import DOCUMENTS
from tabsheaf.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tabsheaf.llm.language_id import fit_language_model, filter_by_language_score
from tabsheaf.llm.mixing import mix_sources, assign_cyclic_weights
from tabsheaf.llm.packing import pack_documents
from tabsheaf.llm.queries import MIX_CONFIG, SOURCE_WEIGHTS, word_bpe_packing_config
from tabsheaf.llm.secret_scan import SecretScanCache
from tabsheaf.plans.scratch import scratch_scope
from tabsheaf.queries.common import new_output_dir
from tabsheaf.sources.tables import read_table
from tabsheaf.storage.files import without_wildcards


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters or a low language score. Other rows are unchanged.

    The model is trained on the labelled documents; those with a null `lang` are scored like any other.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on five-word shingles, keeping the row with the smallest id per cluster.

    Exact duplicate rows also form a cluster. Texts that are null or have no words never match and are retained.
    """
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, leaving other text unchanged. Keep all rows, including duplicates."""
    return _update_char_counts(
        SecretScanCache(spark, new_output_dir(spark, "ledger")).redact(docs)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target share. Copies keep their id."""
    return _update_char_counts(
        mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 4096-token sequences. Null text yields only the end token."""
    return pack_documents(docs, word_bpe_packing_config()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    output_dir = new_output_dir(spark, "pipeline")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(without_wildcards(f"{output_dir}/{name}"))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the text, keeping the existing value where the text is null."""
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )
