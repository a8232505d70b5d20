"""In-memory access to a folder of Parquet tables."""

from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as parquet

from tests.brute_force.values import (
    as_list,
    normalize_column_name,
    to_cell_text,
    make_unique_column_names,
    group_by,
    get_member,
    parse_json,
    typed,
)


class Descriptor:
    def __init__(self, value):
        self.value = value
        self.fields = as_list(get_member(value, "schema", "fields"))
        self.names = [get_member(field, "name") for field in self.fields]
        self.types = [get_member(field, "type") for field in self.fields]
        primary_key = get_member(value, "primaryKey")
        primary_key = (
            get_member(value, "schema", "primaryKey")
            if primary_key is None
            else primary_key
        )
        self.key_names = (
            [primary_key] if type(primary_key) is str else as_list(primary_key) or None
        )
        self.key_positions = self.key_names and [
            self._position(name) for name in self.key_names
        ]

    def _position(self, name):
        exact_matches = [
            pos for pos, field_name in enumerate(self.names, 1) if field_name == name
        ]
        normalized_matches = [
            pos
            for pos, field_name in enumerate(self.names, 1)
            if normalize_column_name(field_name) == normalize_column_name(name)
        ]
        return (exact_matches + normalized_matches + [None])[0]

    def cells(self, row):
        if isinstance(row, list):
            return (row + [None] * len(self.names))[: len(self.names)]
        return [get_member(row, name) for name in self.names]


class Dataset(Descriptor):
    def __init__(self, entry, chunks):
        super().__init__(parse_json(entry.info))
        vars(self).update(vars(entry))
        self.chunks = sorted(chunks, key=lambda chunk: chunk.chunk_id)

    @cached_property
    def rows(self):
        rows = []
        for chunk in self.chunks:
            payload = parse_json(chunk.j)
            rows_by_layout = {
                "tab-aoa": as_list(payload),
                "tab-aoo": as_list(payload),
                "tab-1apr": [payload],
                "tab-1opr": [payload],
            }
            for pos, row in enumerate(rows_by_layout.get(self.layout, []), 1):
                texts = [to_cell_text(cell) for cell in self.cells(row)]
                rows.append(
                    SimpleNamespace(
                        place=(chunk.chunk_id, pos),
                        row_no=len(rows) + 1,
                        value=row,
                        texts=texts,
                    )
                )
        return rows

    @cached_property
    def view(self):
        columns = make_unique_column_names(self.names)
        typed_rows = []
        for row in self.rows:
            values = [
                typed(text, field_type)
                for text, field_type in zip(row.texts, self.types)
            ]
            typed_rows.append(
                SimpleNamespace(
                    **vars(row), values=values, **dict(zip(columns, values))
                )
            )
        return typed_rows

    def column(self, field_pos):
        return [row.texts[field_pos - 1] for row in self.rows]


class Tables:
    """Expose each table as a lazily loaded attribute holding its rows. Index by URN to look up a dataset."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, table_name):
        rows = [
            SimpleNamespace(**row)
            for row in parquet.read_table(
                f"{self.folder}/{table_name}.parquet"
            ).to_pylist()
        ]
        setattr(self, table_name, rows)
        return rows

    def __getitem__(self, urn):
        return self.by_urn[urn]

    @cached_property
    def datasets(self):
        chunks_by_dataset = group_by(
            self.dataset_chunks, lambda chunk: chunk.dataset_id
        )
        return [
            Dataset(entry, chunks_by_dataset.get(entry.dataset_id, []))
            for entry in self.dataset_meta
        ]

    @cached_property
    def by_urn(self):
        return {dataset.urn: dataset for dataset in self.datasets}

    @cached_property
    def deliveries(self):
        """Map each file path to its file IDs, ordered by modification time (oldest first)."""
        sorted_files = sorted(
            self.csv_files, key=lambda file: (file.modified_at, file.file_id)
        )
        return {
            path: [file.file_id for file in files]
            for path, files in group_by(
                sorted_files, lambda file: file.file_path
            ).items()
        }

    @cached_property
    def records(self):
        return group_by(
            sorted(self.csv_records, key=lambda record: record.record_no),
            lambda record: record.file_id,
        )

    def current(self, path):
        return self.deliveries.get(path, [None])[-1]

    def header(self, file_id):
        return next(
            (
                record.record_text
                for record in self.records.get(file_id, [])
                if record.record_no == 0
            ),
            None,
        )

    def data(self, file_id):
        return [
            record for record in self.records.get(file_id, []) if record.record_no != 0
        ]

    def all_fields(self):
        return [
            (dataset, pos, field_type)
            for dataset in self.datasets
            for pos, field_type in enumerate(dataset.types, 1)
        ]
