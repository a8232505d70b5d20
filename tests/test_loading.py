"""Test loading from files on disk. All file contents, including the malformed ones, are synthetic."""

import json
import math
import re
from datetime import date

import pytest
from tabsheaf.cli import main
from tabsheaf.operators.rows import rows_after_header
from tabsheaf.sources.text_files import read_csv_records
from tests.awkward import descriptor

TOWNS = descriptor("Town ID:integer,name")


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_reads_multiline_records_across_partition_boundaries(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    multiline_text = 'a ""b""\r\n\n'
    last_cells = ["", "z", '"x\ny"']
    records = [
        f'{n},"{multiline_text * (n % 4)}",{last_cells[n % 3]}' for n in range(1500)
    ]
    path = write(tmp_path / "big.csv", "\ufeff" + "\r\n".join(records))
    assert spark.read.text(path).rdd.getNumPartitions() > 10
    assert [
        row.record_text
        for row in read_csv_records(spark, [path]).orderBy("line_no").collect()
    ] == records


@pytest.fixture
def manifest_file(tmp_path):
    resources = [
        {**TOWNS, "name": name, "path": f"data/{name}.csv"}
        for name in ("Área [1] 100%", "bad", "lost", "empty")
    ]
    write(
        tmp_path / "org/towns/datapackage.json",
        json.dumps({"resources": resources}, indent=1),
    )
    write(tmp_path / "org/towns/data/Área [1] 100%.csv", 'id,name\n1,"two\nlines"\n')
    write(tmp_path / "org/towns/data/bad.csv", "id,name\nx,y\n")
    write(tmp_path / "org/towns/data/empty.csv", "")
    write(tmp_path / "loose/days.csv", "day;n\n2024-01-01;1.50\n")
    manifest = {
        "remote": {
            "org/towns": {"_corrections_": {"resources": [{"primaryKey": "town id"}]}},
            "org/absent": None,
        },
        "local-csv": {
            "misc": {"folder": "loose", "separator": ";"},
            "": [str(tmp_path / "org/towns/data/bad.csv")],
        },
    }
    return write(tmp_path / "manifest.json", json.dumps(manifest))


def test_cli_end_to_end_from_load_to_export(spark, manifest_file, tmp_path, capsys):
    def run_cli(*args):
        main([str(tmp_path / "store"), *args])
        return capsys.readouterr().out

    assert {"no_package", "bad_data", "misc:days"} <= set(
        run_cli("load", manifest_file).replace("|", " ").split()
    )
    assert "|2024 |" in run_cli(
        "sql", "select year(day) as since from vw_misc_days where n = 1.5"
    )
    assert "the dataset has no rows" in run_cli("validate", "org:empty")
    assert run_cli("merge", "org:area_1_100_", "org:empty", "--new", "Both") == "both\n"
    run_cli("merge", "org:area_1_100_", "--into", "org:empty")
    run_cli("drop", "org:bad", "org:lost")
    assert "org:bad" not in run_cli("summary")
    run_cli("export", str(tmp_path), "org:empty", "--format", "json-objects")
    [exported_file] = tmp_path.glob("out_org_empty.json/part-*")
    assert exported_file.read_text() == '{"Town ID":1,"name":"two\\nlines"}\n'
    with pytest.raises(SystemExit, match="unlike_types"):
        run_cli("merge", "bad", "--into", "org:empty")
