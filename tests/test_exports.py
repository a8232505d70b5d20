import csv
import json

import pytest
from pyspark.errors import AnalysisException

from tabsheaf.jobs import publish
from tabsheaf.operators.rows import pack_rows
from tabsheaf.storage import record_files
from tests.awkward import descriptor
from tests.comparing import assert_same_rows
from tests.small_stores import make_store


def read_part_files(folder):
    return [
        file.read_bytes().decode().split("\n")[:-1]
        for file in sorted(folder.glob("part-*"))
    ]


def test_pack_rows_prepends_header_when_requested(store):
    packs_df = pack_rows(
        store.chunks, store.catalog.where("urn = 'null key'"), 2, with_header=True
    )
    expected = [
        (1, 2, '[["a","b"],[7,"x;"],["7","x;"]]'),
        (2, 1, '[["a","b"],[";7","x"]]'),
    ]
    assert_same_rows(packs_df.drop("dataset_id"), expected)


def test_exported_packages_are_readable_without_tabsheaf(spark, store, tmp_path):
    output_dir = tmp_path / "published"
    skipped_df = publish.export_packages(store, str(output_dir), rows_per_file=1500)
    assert ("loop0", "no_fields") in skipped_df.collect()
    packages = [
        json.loads(file.read_text())
        for file in (output_dir / "packages").glob("part-*")
    ]
    [resource] = [
        entry
        for package in packages
        for entry in package["resources"]
        if entry["name"] == "long"
    ]
    rows_by_file = [
        list(csv.reader((output_dir / path).read_text().splitlines()))
        for path in resource["path"]
    ]
    expected = [[str(n)] for size in (999, 1, 2500, 501) for n in range(size)]
    assert [rows[0] for rows in rows_by_file] == [["n"]] * 3 and [
        row for rows in rows_by_file for row in rows[1:]
    ] == expected
    reloaded_df = (
        publish.read_packages(spark, str(output_dir))
        .where("urn = 'long'")
        .select("row_no", "cells")
    )
    assert_same_rows(reloaded_df, enumerate([["n"], *expected]))


def test_export_uses_single_data_directory_and_does_not_overwrite(spark, tmp_path):
    store = make_store(
        spark,
        tmp_path,
        **{f"d{n}": ("tab-aoa", descriptor("n"), [f"[[{n}]]"]) for n in range(30)},
    )
    output_dir = tmp_path / "published [1] 100%"
    publish.export_packages(store, str(output_dir))
    [run_dir] = [path for path in (output_dir / "data").rglob("*") if path.is_dir()]
    assert sorted(file.read_text() for file in run_dir.iterdir()) == sorted(
        f'"n"\n"{n}"\n' for n in range(30)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        publish.export_packages(store, str(output_dir))


@pytest.mark.parametrize("in_tasks", [True, False], ids=["pyarrow", "spark"])
def test_exported_records_round_trip_across_file_and_batch_boundaries(
    spark, tmp_path, configure, monkeypatch, in_tasks
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    monkeypatch.setattr(record_files, "_BATCH_ROWS", 2)
    monkeypatch.setattr(record_files, "can_reach", lambda *_: in_tasks)
    rows = [
        [text]
        for text in (
            None,
            "",
            'a"\nb',
            "\n\n",
            "\r",
            "é\r\n",
            '"',
            None,
            "x" * 100_000,
            None,
        )
    ]
    text_dataset = ("tab-aoa", descriptor("text"), [json.dumps(rows)])
    empty_dataset = ("tab-aoa", descriptor("a,b"), [])
    publish.export_packages(
        make_store(spark, tmp_path, texts=text_dataset, empty=empty_dataset),
        f"{tmp_path}/out",
        rows_per_file=3,
    )
    expected = [
        ("empty", 0, ["a", "b"]),
        *(("texts", *indexed_row) for indexed_row in enumerate([["text"], *rows])),
    ]
    assert_same_rows(
        publish.read_packages(spark, f"{tmp_path}/out").select(
            "urn", "row_no", "cells"
        ),
        expected,
    )
