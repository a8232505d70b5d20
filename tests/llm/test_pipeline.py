from functools import partial

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tabsheaf.llm.queries import word_bpe_packing_config
from tabsheaf.plans.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    words_of,
)

SYLLABLES = {"en": "th he in er an".split(), "fr": "ou ai eau é que".split()}
CLEAN_ROWS = [
    (
        doc_id,
        generate_text(doc_id, 120, SYLLABLES[lang]),
        lang,
        ("web", "books", None)[doc_id % 3],
    )
    for doc_id, lang in enumerate(["en", "fr"] * 40)
]
UNLABELLED_ROWS = [
    (100, generate_text(100, 3000, SYLLABLES["fr"]), None, "web"),
    (None, generate_text(101, 50, SYLLABLES["en"]), None, None),
]
NON_ALPHABETIC_ROWS = [
    (200, None, "en", "web"),
    (201, "", None, None),
    (202, "12 345 !", "fr", "web"),
]
DUPLICATE_ROWS = [
    (300, apply_random_edits(CLEAN_ROWS[0][1], 1, 1), "en", "web"),
    (301, *CLEAN_ROWS[1][1:]),
    CLEAN_ROWS[2],
]
# Dummy password used only for testing.
ROW_WITH_SECRET = (
    400,
    generate_text(400, 100, SYLLABLES["en"]) + " password: made-up-for-tests the",
    "en",
    "web",
)


@pytest.fixture(scope="module")
def outputs(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                *CLEAN_ROWS,
                *UNLABELLED_ROWS,
                *NON_ALPHABETIC_ROWS,
                *DUPLICATE_ROWS,
                ROW_WITH_SECRET,
            ],
        ),
        "score",
    )
    input_columns, rows_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
        assert name == "packing" or docs_df.columns == input_columns
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def test_cleaning_stages_drop_or_redact_only_expected_rows(outputs):
    assert_same_rows(
        [row[:4] for row in outputs["language_id"]],
        [*CLEAN_ROWS, *UNLABELLED_ROWS, *DUPLICATE_ROWS, ROW_WITH_SECRET],
    )
    assert_same_rows(
        [row[:4] for row in outputs["near_duplicates"]],
        [*CLEAN_ROWS, *UNLABELLED_ROWS, ROW_WITH_SECRET],
    )
    redacted_row = (
        400,
        ROW_WITH_SECRET[1].replace("password: made-up-for-tests", "[SECRET]"),
        *ROW_WITH_SECRET[2:],
    )
    assert_same_rows(
        [row[:4] for row in outputs["secret_scan"]],
        [*CLEAN_ROWS, *UNLABELLED_ROWS, redacted_row],
    )


def test_source_mix_increases_word_count_by_50_percent(outputs):
    n_words_before, n_words_after = (
        sum(len(words_of(row.text)) for row in outputs[name])
        for name in ("secret_scan", "source_mix")
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, abs=2)
    assert all(
        row.n_chars == len(row.text)
        for name in ("secret_scan", "source_mix")
        for row in outputs[name]
    )


def test_packs_all_source_mix_rows(outputs):
    tokenizer = Tokenizer.from_file(word_bpe_packing_config().tokenizer_path)
    token_ids_by_doc = {}
    for piece in sorted(outputs["packing"], key=lambda piece: piece.start):
        token_ids_by_doc.setdefault((piece.doc_id, piece.row_id), []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    encode = partial(tokenizer.encode, add_special_tokens=False)
    expected = [
        (row.doc_id, [*encode(row.text).ids, 2]) for row in outputs["source_mix"]
    ]
    assert_same_rows(
        [(doc_id, token_ids) for (doc_id, _), token_ids in token_ids_by_doc.items()],
        expected,
    )


def test_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
