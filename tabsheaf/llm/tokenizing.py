"""Tokenization using public vocabulary files, which must exist at the same path on every executor."""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tabsheaf.llm.workers import flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
# Pre-tokenization pattern that byte-level BPE applies before merging.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CACHE_BYTES = 24 << 20
_TEXTS_PER_CALL = 2048
_WHITESPACE_PROBE = " It's one of the\twords,  and\r\n1 2 . ,\x0b\x0cÉ ́ \n"


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to `filename` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class Encoder:
    """A batch text encoder that exactly matches the output of a `tokenizers` file, without adding special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded once per batch, and a bounded cache avoids re-encoding frequent words.
    """

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, *word_ids = self._encode(
            pa.array([_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()])
        ).to_pylist()
        self._by_word = text_ids == b"".join(word_ids)
        # Two Arrow columns take a fifth of the memory that a dict would.
        self._cache = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. Null texts produce no tokens."""
        texts = texts.fill_null("").cast(pa.string())
        if self._by_word:
            words = pc.ascii_split_whitespace(texts)
            dict_encoded = words.flatten().dictionary_encode()
            data, word_offsets = flatten_bytes(
                self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
            )
            offsets = word_offsets[words.offsets.to_numpy()]
        else:
            data, offsets = flatten_bytes(self._encode(texts))
        return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self._cache["word"], value_set=words)
        hits = word_indices.drop_null().to_numpy()
        cached_ids = self._cache["ids"].filter(word_indices.is_valid())
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = pa.table(
            [words.take(misses), self._encode(words.take(misses))],
            schema=self._cache.schema,
        )
        if self._cache.nbytes + new_entries.nbytes <= _CACHE_BYTES:
            self._cache = pa.concat_tables([self._cache, new_entries])
        encoded = pa.concat_arrays([*cached_ids.chunks, *new_entries["ids"].chunks])
        return encoded.take(np.argsort(np.concatenate([hits, misses])))

    def _encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as bytes."""
        ids, offsets = array("I"), array("i", [0])
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts[start : start + _TEXTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids) * ids.itemsize)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.asarray(ids, TOKEN_ID_DTYPE)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """Load one encoder per worker process, so its cache is reused across tasks."""
    return Encoder(path)


@lru_cache(maxsize=1)
def load_byte_bpe(path: str) -> tiktoken.Encoding:
    """Load a byte-level BPE from a ranks file. It defines no special tokens, so input text cannot inject one."""
    with open(path, "rb") as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    return tiktoken.Encoding(
        path, pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
