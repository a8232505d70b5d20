"""Synthetic test data and reference implementations of word tokenization."""

import random
import re
import string

from tabsheaf.llm.corpus import DOCUMENTS
from tabsheaf.sources.tables import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "two words",
    "Ünï ÜNÏ 😀\xa0x \x00 y",
    "x" * 100_000,
    "again " * 5000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return words_of((text or "").translate(_ASCII_LOWER))


def generate_text(seed, n_words, syllables="ka lo mi nu pe ra si tu va ze".split()):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_texts_df(spark, rows):
    """Create a `(doc_id, text)` DataFrame from tuples or plain texts. Plain texts use their index as `doc_id`."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def make_documents_df(spark, rows):
    """Create a documents DataFrame from `(doc_id, text, lang, source)` tuples."""
    return create_local_dataframe(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in rows],
        DOCUMENTS.schema,
    )


def with_conflicting_columns(df, *extra_names):
    """Add columns whose names collide with the operators' internal columns."""
    common_names = ("row", "key", "size", "block", "count", "_salt", "dotted.name")
    return df.selectExpr(
        "*",
        *[f"'mine' as `{name}`" for name in dict.fromkeys(common_names + extra_names)],
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
