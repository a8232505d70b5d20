"""Storage layouts and the definitions of a store's three tables."""

from __future__ import annotations

from dataclasses import dataclass

# A layout defines the structure of a chunk's JSON value.
DEFAULT_LAYOUT = "tab-aoa"
PACKED_LAYOUTS = ("tab-aoa", "tab-aoo")  # an array of rows
SINGLE_ROW_LAYOUTS = ("tab-1apr", "tab-1opr")  # one row
DOCUMENT_LAYOUTS = (
    "bag",
    "objs-free",
    "json-ld",
    "tab-aoa-trans1",
)  # stored and measured for size, but have no rows
OBJECT_ROW_LAYOUTS = (
    "tab-aoo",
    "tab-1opr",
)  # rows are objects; the other tabular layouts use arrays
TABULAR_LAYOUTS = PACKED_LAYOUTS + SINGLE_ROW_LAYOUTS
LAYOUTS = TABULAR_LAYOUTS + DOCUMENT_LAYOUTS


@dataclass(frozen=True)
class Table:
    """A Parquet table definition: name, DDL schema, primary key and clustering columns."""

    name: str
    schema: str
    key: tuple[str, ...]
    clustered_by: tuple[str, ...] = ()


NAMESPACES = Table(
    "dataset_ns",
    "ns_id bigint, ns_name string, dft_lang string, created date",
    ("ns_id",),
)
CATALOG = Table(
    "dataset_meta",
    "dataset_id bigint, urn string, ns_name string, dataset_name string, layout string, is_canonic boolean, "
    "sametypes_as string, projection_of string, info string, asserts string, created date",
    ("dataset_id",),
)
CHUNKS = Table(
    "dataset_chunks",
    "chunk_id bigint, dataset_id bigint, is_distrib boolean, j string",
    ("chunk_id",),
)
# A store adds two columns, which are null in externally written chunks. `own_layout` overrides the dataset's layout for
# a chunk that a merge could not convert, and `n_elements` is the length of `j` when it is an array.
OPTIONAL_CHUNK_COLUMNS = {"own_layout": "string", "n_elements": "int"}
STORED_CHUNKS = Table(
    CHUNKS.name,
    ", ".join([CHUNKS.schema, *map(" ".join, OPTIONAL_CHUNK_COLUMNS.items())]),
    CHUNKS.key,
    clustered_by=("dataset_id", "chunk_id"),
)
# Chunks are split at this size. Only a single-row chunk can exceed it.
CHUNK_BYTES = 16 << 20
