"""Table definitions for a text corpus, and column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsheaf.model import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    ("doc_id",),
)
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<double>", ("vec_id",))
PAGES = Table("pages", "page_id bigint, url string, html string", ("page_id",))
CONVERSATIONS = Table(
    "conversations",
    "conv_id bigint, turn bigint, role string, text string",
    ("conv_id", "turn"),
)

# A word is any sequence of characters other than ASCII whitespace.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

# Shuffling full texts is expensive, so lookup tables with a measured size up to this threshold are broadcast.
TEXT_JOIN_BROADCAST_BYTES = 32 << 20
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_BYTES_PER_ROW = 64


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def estimate_block_count(
    docs: DataFrame, block_bytes: int, bytes_per_row: int = _BYTES_PER_ROW
) -> int:
    """Estimate how many blocks of about `block_bytes` the rows need, measuring text in UTF-8 bytes."""
    n_rows, n_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return ((n_bytes or 0) + n_rows * bytes_per_row) // block_bytes + 1


def wrap_row_in_struct(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct so that `extra_columns` can be added without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_columns.items()],
    )
