"""Queries that run each training-data operator on a full table in `data_dir` and return an easily compared result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsheaf.llm.chat import ChatFormat, render_speaker_examples
from tabsheaf.llm.corpus import CONVERSATIONS, DOCUMENTS, EMBEDDINGS, PAGES
from tabsheaf.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from tabsheaf.llm.language_id import fit_language_model, predict_language
from tabsheaf.llm.mixing import MixConfig, plan_mix, assign_cyclic_weights
from tabsheaf.llm.ngram_model import fit_ngram_model, score_texts
from tabsheaf.llm.packing import PackingConfig, pack_documents
from tabsheaf.llm.secret_scan import BASE_RULES, SecretScanCache
from tabsheaf.llm.tokenizing import vocabulary_path
from tabsheaf.llm.top_k import SearchConfig, top_inner_products
from tabsheaf.llm.warc import WarcCollection
from tabsheaf.queries.common import new_output_dir
from tabsheaf.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = MixConfig(scale=1.5, max_epochs=2)


def word_bpe_packing_config() -> PackingConfig:
    return PackingConfig(vocabulary_path("word_bpe_49k.json"), end_id=2, window=4096)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled per document for a 150% mix with source weights 5, 2, 1 and at most two epochs."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and tokenize each conversation once per participant, with the loss on that participant's turns."""
    turns = read_table(spark, data_dir, CONVERSATIONS)
    return render_speaker_examples(
        turns, ChatFormat(vocabulary_path("byte_bpe_50k.tiktoken"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the base rules' findings, plus the spans found by all rules."""
    scanned = SecretScanCache(spark, new_output_dir(spark, "ledger")).scan(
        read_table(spark, data_dir, DOCUMENTS)
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *[
            F.size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a bigram model trained on six of seven folds."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    is_held_out = _is_in_fold(2, 7)
    model = fit_ngram_model(docs.where(~is_held_out), order=2)
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two of three folds."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    is_held_out = _is_in_fold(1, 3)
    predictions = predict_language(
        docs.select("doc_id", "text"), fit_language_model(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component (3-word shingles, Jaccard >= 0.9)."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, DOCUMENTS), SimilarityConfig(width=3, threshold=0.9)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by fixed-point inner product for each vector whose id is a multiple of 100."""

    def to_fixed_point(component: Column) -> Column:
        return F.when(F.abs(component) < float("inf"), F.floor(1024 * component))

    vectors = read_table(spark, data_dir, EMBEDDINGS).withColumn(
        "embedding", F.transform("embedding", to_fixed_point)
    )
    return top_inner_products(
        vectors.where("vec_id % 100 = 0"), vectors, SearchConfig(k=10)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and a checksum of its token ids."""
    chunks = pack_documents(
        read_table(spark, data_dir, DOCUMENTS), word_bpe_packing_config()
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read back each record's metadata."""
    collection = WarcCollection(spark, new_output_dir(spark, "warc"))
    collection.write(read_table(spark, data_dir, PAGES), min_revisit_bytes=0)
    records = collection.read(collection.index())
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
