import zlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabsheaf.llm.packing import assemble_sequences, best_fit_decreasing, pack_documents
from tabsheaf.llm.queries import packed_pieces, word_bpe_packing_config
from tabsheaf.llm.tokenizing import Encoder, vocabulary_path
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    "'s",
    "'",
    "A",
    "e",
    "́",
    "Σ",
    "İ",
    "7",
    "?!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(word_bpe_packing_config().tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def get_sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    return sequence_lengths


@given(
    st.integers(1, 70).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_best_fit_decreasing_matches_linear_scan(case):
    window, piece_lengths = case
    sequence_ids, offsets = best_fit_decreasing(piece_lengths, window)
    sequence_lengths = {}
    for i in sorted(range(len(piece_lengths)), key=lambda i: -piece_lengths[i]):
        best_fit_offset = max(
            (
                length
                for length in sequence_lengths.values()
                if length + piece_lengths[i] <= window
            ),
            default=0,
        )
        assert offsets[i] == best_fit_offset == sequence_lengths.get(sequence_ids[i], 0)
        sequence_lengths[sequence_ids[i]] = best_fit_offset + piece_lengths[i]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_encoding_matches_reference_tokenizer(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    encoder = Encoder(vocabulary_path(vocabulary))

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_same_token_ids(texts):
        token_ids, offsets = encoder.encode(
            pa.array(["cut off", *texts], pa.string())[1:]
        )
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_token_ids.tolist()
            for doc_token_ids in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_same_token_ids()


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    config = replace(word_bpe_packing_config(), window=96, pool_bytes=20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed % 70) for seed in range(400)),
        "a " * 95,
        "a " * 96,
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(3, generate_text(1, 30))] * 300]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, rows), "pool", "start", "offset"
    )
    packed_df = pack_documents(docs_df, config)
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.start)
    assert_same_rows(pack_documents(docs_df.repartition(3), config), pieces)

    sequence_lengths = get_sequence_lengths(pieces)
    token_ids_by_doc = defaultdict(list)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, config).collect()
    }
    for sequence_id, length in sequence_lengths.items():
        assert sequences[sequence_id].n_tokens == length <= 96
        assert sequences[sequence_id].ids[4 * length :] == bytes(
            0 if length.bit_count() == 1 else 4 * (96 - length)
        )
    for piece in pieces:
        doc_token_ids = token_ids_by_doc[piece.doc_id, piece.row_id]
        assert (piece.start, piece.length) == (
            len(doc_token_ids),
            min(96, piece.doc_tokens - len(doc_token_ids)),
        )
        doc_token_ids += np.frombuffer(
            sequences[piece.sequence_id].ids, "<u4", piece.length, 4 * piece.offset
        ).tolist()
    assert_same_rows(
        [(key[0], token_ids) for key, token_ids in token_ids_by_doc.items()],
        [(row[0], ids_of(row[1])) for row in rows],
    )


def test_empty_input_produces_no_pieces(spark):
    assert (
        pack_documents(make_texts_df(spark, []), word_bpe_packing_config()).collect()
        == []
    )


def test_packed_pieces_covers_all_tokens_with_low_padding(spark, sample_dir, ids_of):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    token_ids_by_doc = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4") for row in documents
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
    sequence_lengths = get_sequence_lengths(pieces).values()
    assert (
        sum(sequence_lengths)
        == sum(map(len, token_ids_by_doc.values()))
        > 0.99 * 4096 * len(sequence_lengths)
        and max(sequence_lengths) <= 4096
    )
