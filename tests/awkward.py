"""Small edge-case test data for every input table. All values, including the malformed ones, are synthetic."""

import json
import math
import random
from datetime import date, datetime
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as parquet

from tests.brute_force.values import JsonNumber, compact

# Valid and invalid boundary values for each field type.
CELL_TEXTS = {
    "integer": [
        "7",
        "+007",
        " -3 ",
        "-0",
        "2.5",
        "1e3",
        "",
        "7\n",
        "\t7",
        "٣",
        "9223372036854775807",
        "9223372036854775808",
    ],
    "year": ["2024", "-1", "2147483647", "2147483648"],
    "number": [
        *(
            "1.50",
            "5.0e-1",
            "-1E2",
            " 7.25 ",
            "0e50",
            "1e-400",
            "0.0000000000000000005",
            "-0.0",
            ".5",
            "5.",
            "1e20",
            "NaN",
        ),
        *(
            "774106.71072306627407",
            "0.0000001",
            "12,50",
            "1d",
            "-0.0000000000000000015",
        ),
    ],
    "float": [
        *(
            "1.005",
            "-2.5",
            "-0.004",
            "1e-7",
            "1e-300",
            "2.82879384806159E17",
            "99999999999999999999",
            "1e20",
            "Infinity",
        ),
        *("0.1000000000000000055", "12345678.5", "1f", "0x1p3", "100", "-0", "2.675"),
    ],
    "boolean": ["true", "ON", " n ", "0", "maybe", "", "2"],
    "date": [
        "2024-02-29",
        " 0001-01-01 ",
        "2023-02-29",
        "2024-1-1",
        "2024-01-01T00:00:00",
        "1582-10-10",
    ],
    "datetime": [
        *(
            "2024-01-31T23:59:59",
            "2024-03-10 02:30:00",
            " 1999-12-31 00:00:00 ",
            "2024-01-01T24:00:00",
            "2024-01-01",
        ),
        *(
            "2024-01-01T00:00:00.5",
            "2024-01-01T00:00:00Z",
            "2024-02-30T00:00:00",
            "1500-06-01T12:00:00",
        ),
    ],
    "array": [
        "[]",
        '[7, null, "a\\"b", [1.50], {"b": 1, "a": true}]',
        " [1] ",
        "[1] [2]",
        "[1",
        "{}",
        "a;b",
        "['a']",
    ],
    "object": ["{}", '{"b": [1.0], "a": null}', '{"a": 1}}', "[]", "null"],
    "string": [
        "",
        " ",
        "plain",
        'say "hi", twice',
        "two\nlines",
        "a\r\nb\r",
        "back\\slash\\",
        "#tab\t",
        "🌾é",
        "null",
        "\\N",
        '"',
    ],
}
PHRASES = [
    *(
        "Rio - Grande (Sul)",
        " a . b ' c | d ",
        "x – y–z - - w",
        "ΟΔΟΣ İ",
        "no\u00a0break",
        "(),;",
        "a - (b",
        "e\u0301",
        "abc",
    ),
    *("🌾" * 61, "word " * 100, "", None),
]
FIELD_NAMES = [
    "Área (km2)",
    "area km2_",
    "a",
    "A",
    "a_2",
    "a",
    None,
    "",
    "%",
    "select",
    "2020 Größe",
    "(x)",
    "e\u0301",
    "й`.が",
    "pos",
]
BAG_TEXTS = [
    *(
        '{"a":2,"b":1}',
        '{"a":1,"c":4}',
        '{"a":null,"other":0}',
        '{"a":-1,"other":null,"Other":3,"other ":1,"":2}',
        "{}",
        None,
    ),
    *(
        '{"a":2147483647,"b":2147483647}',
        '{"a":2147483648,"b":2.5,"c":"3","d":true,"e":[1],"f":1.0,"other":-2147483648}',
    ),
    *("[1]", "null", '{"a":1', '{ "a" : 1 , "x\\":y" : 2 }', '{"a":1} {}', '{"a":0}'),
]
EARLY = datetime(2024, 1, 1, 23, 59, 59)
LATE = datetime(2024, 3, 10, 2, 30, 0, 123456)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "time": pa.timestamp("us"),
    "texts": pa.list_(pa.string()),
    "": pa.string(),
}


def write_tables(folder):
    builder = _StoreBuilder()
    _add_named_datasets(builder)
    _add_other_datasets(builder)
    deliveries, records = _make_deliveries()
    tables = {
        "dataset_ns": (
            "ns_id:bigint ns_name dft_lang created:date",
            [
                (ns_id, name, None, None)
                for ns_id, name in enumerate(
                    ["", "fiscal", "census", "geo", "ref", "unused"]
                )
            ],
        ),
        "dataset_meta": (
            "dataset_id:bigint urn ns_name dataset_name layout is_canonic:boolean "
            "sametypes_as projection_of info asserts created:date",
            builder.entries,
        ),
        "dataset_chunks": (
            "chunk_id:bigint dataset_id:bigint is_distrib:boolean j",
            builder.chunks,
        ),
        "packages": ("package_path descriptor_json", _make_packages()),
        "manifest_entries": (
            "entry_id:bigint entry_group entry_key spec",
            _make_manifest(),
        ),
        "csv_files": ("file_id:bigint file_path modified_at:time", deliveries),
        "csv_records": ("file_id:bigint record_no:bigint record_text", records),
        "catalog_requests": (
            "request_id:bigint sent_at:time ns_name dataset_name layout info",
            _make_catalog_requests(),
        ),
        "merge_requests": (
            "merge_id:bigint verb source_urns:texts target_name",
            _make_merge_requests(),
        ),
        "rename_requests": (
            "rename_id:bigint kind old_name new_name",
            _make_rename_requests(),
        ),
        "bags": (
            "bag_id:bigint bag_group:bigint seen_at:time bag_a bag_b",
            _make_bags(),
        ),
        "assert_runs": (
            "run_id:bigint dataset_id:bigint ran_at:time assert_list",
            _make_assert_runs(),
        ),
        "customer": (
            "c_custkey:bigint c_name c_mktsegment",
            [(key, text, None) for key, text in enumerate(CELL_TEXTS["string"])],
        ),
        "orders": (
            "o_orderkey:bigint o_custkey:bigint o_orderstatus o_totalprice:double o_orderdate:time",
            _make_orders(),
        ),
    }
    for name, (columns, rows) in tables.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, _, dtype in (
                    spec.partition(":") for spec in columns.split()
                )
            ]
        )
        shuffled = random.Random(name).sample(rows, len(rows))
        parquet.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in shuffled], schema
            ),
            folder / f"{name}.parquet",
        )


def descriptor(fields, **members):
    """`fields` is a list of `(name, type)` or a text like 'id:integer,name', where the default type is string."""
    if isinstance(fields, str):
        fields = [
            (name, dtype or "string")
            for name, _, dtype in (spec.partition(":") for spec in fields.split(","))
        ]
    field_defs = [
        {key: value for key, value in zip(("name", "type"), field) if value is not None}
        for field in fields
    ]
    return {**members, "schema": {"fields": field_defs, **members.get("schema", {})}}


def _make_rows(n_rows, *columns):
    return [list(row[1:]) for row in zip(range(n_rows), *map(cycle, columns))]


class _StoreBuilder:
    def __init__(self):
        self.entries, self.chunks = [], []

    def add(
        self,
        urn,
        info,
        chunks,
        layout="tab-aoa",
        canonic=False,
        sametypes_as=None,
        projection_of=None,
        asserts=None,
    ):
        dataset_id, (namespace, _, name) = len(self.entries) * 3 - 5, urn.rpartition(
            ":"
        )
        text = json.dumps(info) if isinstance(info, dict) else info
        self.entries.append(
            (
                dataset_id,
                urn,
                namespace,
                name,
                layout,
                canonic,
                sametypes_as,
                projection_of,
                text,
                asserts,
                date.min,
            )
        )
        for chunk in chunks:
            # Chunk ids start out negative and then have increasingly large gaps.
            self.chunks.append(
                ((len(self.chunks) - 3) ** 7, dataset_id, False, compact(chunk))
            )


def _add_named_datasets(builder):
    malformed_rows = [[], None, "total", 17, {}]
    states = ["AA", "AA", "aa", None, "BB", "AA", "NA"]
    cities = [
        "Rio - Grande",
        "rio , grande",
        "Porto",
        "Prto",
        "Oprto",
        "old port",
        "x",
        "🌾orto",
        "",
        None,
        "Santos",
        "unlabelled",
        "ghost",
    ]
    payments = _make_rows(
        150,
        [3, 20, 3, None, *CELL_TEXTS["integer"]],
        [*CELL_TEXTS["datetime"], None],
        states,
        cities,
        [
            "0-15",
            "000000016",
            "4095",
            "4096",
            "2147483",
            "1234567890",
            "",
            None,
            "12 ",
            "999999999",
            "25",
        ],
        [1, 0, None, -1, JsonNumber("0.005"), True, *CELL_TEXTS["number"]],
        [8, 0, 3, None, 200, 16000, *CELL_TEXTS["number"][:9]],
        [JsonNumber("1.005"), None, *CELL_TEXTS["float"]],
        [True, False, None, *CELL_TEXTS["boolean"]],
        [
            ["b", None, "a", "b", "", "B", "🌾", "\uffff"],
            [],
            [None],
            None,
            [1, [2]],
            *CELL_TEXTS["array"],
        ],
        [*PHRASES, *CELL_TEXTS["string"], 5, {"k": [1]}],
    )
    for row, payee in zip(payments, cycle([*PHRASES, *CELL_TEXTS["string"]])):
        row.insert(5, payee)
    fields = (
        "Payment ID:integer,Paid at:datetime,State,City,Postal-Code,Payée,Amount:number,Planned:number,"
        "Rate %:float,Settled?:boolean,Tags:array,Memo"
    )
    irregular_rows = [
        *malformed_rows,
        [1],
        payments[0] + ["extra"],
        {"Payée": "by name", "Tags": ["x"], "Amount": 2, "payée": "no"},
    ]
    rules = (
        '[{"code":2.10,"field":"Amount","test":"min","value":0.005,"message_fail":"low"},'
        '{"code":3,"field":"Memo","test":"max_length","value":60,"is_warning":true,"pgroup":""},'
        '{"field":"memo","test":"filled"},{"code":4,"field":"State","test":"min"},'
        '{"code":5,"field":"State","test":"odd"},null]'
    )
    chunks = [
        payments[:70],
        [],
        {"note": "pending"},
        None,
        irregular_rows,
        payments[70:],
    ]
    builder.add(
        "fiscal:payments",
        descriptor(fields, primaryKey="Payment ID"),
        chunks,
        asserts=rules,
    )

    budget = [
        ["u", "s", 1, 1, None, "2.5", 4, *[0] * 8, "n/a"],
        ["x", "x", "x"],
        [0, 0, 0, 1, 2, 3, "?"],
        [0, 0, 0, ""],
        [0, 0, 0, [1]],
    ]
    builder.add(
        "fiscal:budget",
        descriptor("unit,state,fiscal_year:integer,m01:number"),
        [budget, malformed_rows],
    )
    ages = [
        ["t", "s", 2**63 - 1, 1, -1],
        ["t", "s", 2**63 - 1, 1],
        ["t", "s", 1, JsonNumber("2.5")],
        ["t", "s", " 4", None, 5],
        ["t"],
    ]
    builder.add(
        "census:age_counts",
        descriptor("tract,state,a01:integer", primaryKey="TRACT"),
        [ages, malformed_rows],
    )

    postal_ranges = [
        *(
            "[0-10 0-20] [15 30] [15 30]",
            "[20 4095]",
            "[0 2147483646]",
            "[0 2147483647]",
            "[5 4]",
            "[1 2]  [3 4]",
            "[1 2]\n",
            "",
        ),
        *(
            "[31 31] [4096 4096]",
            None,
            "[00000000000000000025 25]",
            "[1 2] [99999999999 99999999999]",
            "[20 4095]",
        ),
    ]
    names = [
        "Rio (Grande)",
        "Porto",
        "PORTO",
        "Porta",
        "Santos",
        None,
        "y",
        "Porte",
        "unlabelled",
    ]
    labels = [
        "rio",
        "porto",
        "port.b",
        "porta",
        "santos",
        "Z",
        "y",
        "porte",
        None,
        "porto",
    ]
    city_rows = _make_rows(
        40,
        names,
        states,
        ["e"],
        [1, "2"],
        labels,
        [1900, "x", None],
        [None],
        postal_ranges,
        CELL_TEXTS["string"],
    )
    fields = "name,state,extId,statId,lexLabel,creation:integer,extinction:integer,postalCode_ranges,notes"
    cities_info = descriptor(fields, schema={"primaryKey": ["state", "lexLabel"]})
    builder.add(
        "geo:city_codes",
        cities_info,
        [city_rows[:9], malformed_rows, city_rows[9:], [city_rows[0]]],
        canonic=True,
    )
    updates = [
        ["new", "AA", None, None, "rio"],
        ["newer", "AA", 1, 2, "rio", "x"],
        ["z", "ZZ", 1, 2, ""],
        ["no key", None, 1, 2, "rio"],
    ]
    builder.add(
        "geo:city_updates",
        cities_info,
        [*updates, *malformed_rows, {"state": "BB", "lexLabel": "santos"}],
        "tab-1apr",
        sametypes_as="geo:city_codes",
    )
    archive_info = descriptor("a,name,c,d,e,f:integer,g:integer,h,i")
    builder.add(
        "geo:city_archive",
        archive_info,
        [[{"a": "old", "name": "AA", "f": 1}, ["older"]], {"note": "x"}],
        sametypes_as="geo:city_codes",
    )

    synonym_chain = [
        ["AA", label, f"link {i + step}"]
        for i, label in enumerate(["y", "rio", "Z", "porte"])
        for step in (0, 1)
    ]
    synonyms = [
        ["AA", "porto", "Old  Port"],
        ["AA", "gone", "ghost"],
        ["AA", "gone", "porto"],
        ["AA", "gone", "y"],
        ["BB", None, "x"],
        *synonym_chain,
    ]
    builder.add(
        "geo:city_synonyms",
        descriptor("state,lexLabel,synonym,kind,ref"),
        [synonyms, synonyms[:2]],
    )
    state_rows = [
        ["AA", None, "State (A)", 1, "NA"],
        ["AA", None, "state , a", 2, "ZZ"],
        ["BB", None, None, 3, None],
        [None, None, "none"],
    ]
    builder.add(
        "geo:state_codes",
        descriptor("subdivision,name_prefix,name,id:integer,country"),
        [state_rows],
    )
    tags = _make_rows(
        40,
        ["b", "a", None, "B", "🌾", "\uffff", "a"],
        ["en", "pt", None, "EN"],
        ["NA", "BR", "NA ", None, "BR"],
        ["x"],
        [1, "?"],
        ["y"],
        [""],
    )
    builder.add(
        "ref:language_tags",
        descriptor(
            "lang,langType,territory,revGenDate,defs:integer,dftLang:boolean,file"
        ),
        [tags],
    )
    builder.add(
        "ref:language_codes",
        descriptor("alpha2,English"),
        [[["en", "🌾" * 31], ["pt", None], ["pt", ""], [None, "none"]]],
    )
    builder.add(
        "ref:country_codes",
        descriptor("official_name_en,ISO3166-1-Alpha-2"),
        [[["N", "NA"], [None, "BR"], ["B", "BR"], ["x", None]]],
    )


def _add_other_datasets(builder):
    dtypes = [*CELL_TEXTS, "time", None]
    rows = _make_rows(17, *[CELL_TEXTS.get(dtype, ["x"]) for dtype in dtypes])
    builder.add(
        "every type",
        descriptor([(str(dtype), dtype) for dtype in dtypes], lang="en"),
        [rows],
    )
    builder.add(
        "names",
        descriptor(
            [(name, "string") for name in FIELD_NAMES],
            primaryKey=["AREA (KM2)", "a", "É"],
        ),
        [[FIELD_NAMES] * 2],
    )
    builder.add(
        "lost key",
        descriptor("a", primaryKey=["a", "b"]),
        [[[1], [1]]],
        asserts='[{"code":1,"field":"a","test":"filled","message":"ok"}]',
    )
    builder.add(
        "empty key",
        descriptor("a", primaryKey=[], schema={"primaryKey": "a"}),
        [],
        asserts='[{"code":1}]',
    )
    builder.add(
        "null key",
        descriptor("a,b", primaryKey=None, schema={"primaryKey": ["b", "a"]}),
        [[[7, "x;"], ["7", "x;"], [";7", "x"]]],
    )
    builder.add(
        "cut off",
        '{"schema": {"fields": [{"name": "a"}]}',
        [[[1]]],
        canonic=True,
        asserts="[",
    )
    builder.add(
        "no fields", descriptor([]), [[1], None], "tab-1opr", sametypes_as="cut off"
    )
    builder.add(
        "no descriptor", None, [{"a": 1}], "bag", canonic=None, projection_of="nowhere"
    )
    builder.add(
        "long",
        descriptor("n:integer"),
        [[[n] for n in range(size)] for size in (999, 1, 0, 2500, 501)],
    )

    pairs = [[f"k{n}", n] for n in range(10)] + [["k0", None]]
    objects = [{"code": code, "n": n} for code, n in pairs]
    builder.add(
        "p1",
        descriptor("k,v:integer", primaryKey="k"),
        [pairs],
        canonic=True,
        projection_of="p5",
    )
    builder.add(
        "p2",
        descriptor("code,n:integer", primaryKey="code"),
        [objects[::-1]],
        "tab-aoo",
        sametypes_as="p1",
    )
    builder.add(
        "p3",
        descriptor("code,n:integer"),
        objects,
        "tab-1opr",
        sametypes_as="p2",
        projection_of="p1",
    )
    builder.add(
        "p4",
        descriptor("k,v:integer"),
        [*pairs[1:10], ["other", 1], [], None],
        "tab-1apr",
        sametypes_as="p4",
    )
    builder.add(
        "p5",
        descriptor("k,v:integer"),
        [pairs[2:10], [["x"], ["y", 1, 2]]],
        canonic=True,
        sametypes_as="p1",
    )
    builder.add(
        "p6", descriptor("k,v:integer"), [pairs], "objs-free", sametypes_as="p1"
    )
    builder.add("p7", descriptor("k,v:number"), [pairs, pairs[:1]], sametypes_as="p1")
    builder.add("p8", descriptor("v:integer"), [], projection_of="p1")
    for i in range(6):
        builder.add(f"chain{i}", None, [], sametypes_as=f"chain{i - 1}" if i else "p3")
    for i in range(4):
        builder.add(f"loop{i}", None, [], projection_of=f"loop{(i + 1) % 3}")


def _quote_csv_cell(text):
    return '"' + text.replace('"', '""') + '"'


def _make_packages():
    def make_resource(path, fields="id:integer,name", **members):
        return descriptor(fields, **{"name": path, "path": path, **members})

    single_value_resources = [
        make_resource(f"{dtype}{i}.csv", f"v:{dtype}")
        for dtype, texts in CELL_TEXTS.items()
        for i in range(len(texts))
    ]
    mixed_resources = [
        make_resource(
            "data/Área 2 (rev).v1.csv",
            name="first",
            ns="",
            lang="en",
            schema={"primaryKey": "id"},
        ),
        make_resource("redelivered.csv", ns="own"),
        make_resource("drift.csv", "id,Name,b,c,d,e"),
        make_resource("lost.csv", ns="Bad NS"),
        make_resource("absent.csv"),
        make_resource("blank.csv", "only"),
        {"name": "no path"},
        {"path": "bare.csv"},
        make_resource("redelivered.csv", "id:boolean,name"),
    ]
    return [
        ("types", json.dumps({"resources": single_value_resources})),
        (
            "org/mixed",
            json.dumps({"ns": "ignored", "resources": mixed_resources}, indent=2),
        ),
        ("/rooted/package", json.dumps({"resources": [make_resource("a.csv")]})),
        ("org/cut", json.dumps({"resources": [make_resource("a.csv")]})[:-1]),
        ("org/none", None),
        ("org/empty", '{"resources": []}'),
        ("org/odd", '{"resources": {"name": "a"}}'),
    ]


def _make_manifest():
    corrections = [
        {"schema": {"fields": [{"name": "x"}, {"type": "string"}]}, "lang": None},
        {"ns": ""},
        {},
        {"path": "blank.csv", "ns": "b"},
    ]
    entries = [
        ("remote", "types", None),
        ("local", "org/mixed", "first"),
        ("remote", "org/mixed", "redelivered.csv"),
        ("remote", "org/mixed", ""),
        ("remote", "org/mixed", "First"),
        (
            "remote",
            "org/mixed",
            {"_corrections_": {"ns": "", "resources": corrections + [{}] * 9}},
        ),
        ("local", "/rooted/package", 5),
        *[
            ("remote", f"org/{name}", None)
            for name in ("cut", "none", "empty", "odd", "absent")
        ],
        ("local-csv", "in", "/in"),
        ("local-csv", "semi", {"folder": "/in", "separator": ";"}),
        ("local-csv", "bar", {"folder": "/in", "separator": "|"}),
        (
            "local-csv",
            "",
            [
                "/in/a.csv",
                None,
                "/in/a.csv",
                "/in/lost.csv",
                "/in/sub/a.csv",
                "/in/B.CSV",
            ],
        ),
        ("local-csv", "Upper", {"folder": "/in/sub", "separator": ""}),
        ("local-csv", "none", "/i"),
        ("local-csv", "null", None),
        ("other", "types", None),
    ]
    return [
        (2 * i, group, key, None if spec is None else json.dumps(spec))
        for i, (group, key, spec) in enumerate(entries)
    ]


def _make_deliveries():
    transfers = [
        f'{n % 2},2024-02-29,2024-03-10 02:30:00,,{_quote_csv_cell(text)},1e-7,Y,"[1,null]",\\'
        for n, text in enumerate(CELL_TEXTS["string"])
    ]
    files = [
        *[
            (f"types/{dtype}{i}.csv", LATE, ["v", _quote_csv_cell(text), ""])
            for dtype, texts in CELL_TEXTS.items()
            for i, text in enumerate(texts)
        ],
        (
            "civic/ledger/data/transfers.csv",
            LATE,
            ["header", *transfers, ',,,,,,,,"a\n\n""\nb"', ",,,,,,,,x\r"],
        ),
        ("civic/ledger/data/transfers.csv", EARLY, ["header", "stale"]),
        (
            "org/mixed/data/Área 2 (rev).v1.csv",
            LATE,
            ["id,name", "1,", '2,""', '2,""', '3,"a,b"'],
        ),
        ("org/mixed/redelivered.csv", EARLY, ["id,name", "1,a", "1,a", "2,b"]),
        ("org/mixed/redelivered.csv", EARLY, ["id,name"]),
        ("org/mixed/redelivered.csv", LATE, ["name,id", "1,a", "0,c"]),
        ("org/mixed/redelivered.csv", LATE, ["id,name,", "1,a", "1,a", "x,b", "3"]),
        ("org/mixed/drift.csv", LATE, ['"id",name,c,,other']),
        ("org/mixed/blank.csv", EARLY, ["only", "x"]),
        ("org/mixed/blank.csv", LATE, []),
        ("org/mixed/bare.csv", LATE, ["a,b", "1,2"]),
        (
            "/in/a.csv",
            LATE,
            [
                "flag,n,day,,n,text",
                '0,007,2024-01-01,2024-01-01 00:00:00,,""',
                "1,1e3,,2024-01-01T00:00:00,,1",
            ],
        ),
        ("/in/semi.csv", LATE, ["a;b", '1,5;"x;y"', "2;|"]),
        ("/in/header.csv", LATE, ["a|b"]),
        ("/in/nothing.csv", LATE, []),
        ("/in/headless.csv", LATE, [None, "1"]),
        ("/in/B.CSV", LATE, ["", "", "yes"]),
        ("/in/sub/a.csv", LATE, ["a", "1"]),
    ]
    deliveries = [
        (file_id, path, modified_at)
        for file_id, (path, modified_at, _) in enumerate(files)
    ]
    records = [
        (file_id, i**5, text)
        for file_id, file in enumerate(files)
        for i, text in enumerate(file[2])
        if text is not None
    ]
    return deliveries, records


def _make_catalog_requests():
    info = json.dumps(descriptor([("a", None), (None, "string")]))
    requests = [
        (LATE, "new", " Towns ", "tab-AOA", info),
        (LATE, "new", "Towns", None, info),
        (EARLY, "new", "TOWNS", "bag", None),
        (None, "new", "towns", "tab-aoo", None),
        (LATE, "new", "Tówns", None, "{"),
        (LATE, "new", "tówns", "json-ld", info),
        (None, "geo", "City_Codes", "bag", None),
        (LATE, "Geo", "x", "", info),
        (LATE, "a , b", "x" * 400, None, info),
        (LATE, None, "(,)", None, info),
        (LATE, "n", None, None, None),
        (LATE, "", "a:b", "", None),
    ]
    return [(i, *request) for i, request in enumerate(requests)] * 2


def _make_merge_requests():
    requests = [
        ("into", ["p1", "p1"], "p2"),
        ("into", ["p3"], "p1"),
        ("into", ["p4", "p1"], "p3"),
        ("into", ["p2", "p6"], "p3"),
        ("into", ["p7"], "p3"),
        ("into", ["p3", "p4"], "p4"),
        ("into", ["p3", None], "p4"),
        ("into", ["p3"], None),
        ("into", ["p3"], "p4"),
        ("into", [], "p4"),
        ("into", None, "p4"),
        ("into", ["loop0"], "loop1"),
        ("new", ["p1", "p7"], "All Pairs"),
        ("new", ["p4", "p2", "p3", "p4", "p6", "p5"], "All Pairs"),
        ("new", ["p1"], "all  pairs"),
        ("new", ["p1"], "P2"),
        ("new", ["p1"], "()"),
        ("new", ["p1"], None),
        ("new", ["no fields"], "a"),
        ("new", ["fiscal:payments"], "b"),
        ("new", None, "c"),
        ("drop", ["p1", None, "P2", "long", "long", "p8"], None),
        ("drop", None, "p3"),
    ]
    return [(i**4, *request) for i, request in enumerate(requests)]


def _make_rename_requests():
    datasets = [
        ("p1", "P2"),
        ("p2", "p1"),
        ("p1", "()"),
        ("p1", " First  Pairs"),
        ("p1", "again"),
        (None, "x"),
    ]
    datasets += [
        ("p2", "first pairs"),
        ("p2", "second try"),
        ("p3", None),
        ("lost", "x"),
        ("geo:city_codes", "Towns"),
    ]
    namespaces = [
        ("geo", "Places"),
        ("geo", "ref"),
        ("geo", "places"),
        ("ref", "places"),
        ("", "x"),
        ("unused", "y"),
    ]
    requests = [("dataset", *rename) for rename in datasets] + [
        ("namespace", *rename) for rename in namespaces
    ]
    return [
        (i, *request) for i, request in enumerate([*requests, ("other", "p4", "x")])
    ]


def _make_bags():
    pairs = [(a, b) for a in BAG_TEXTS for b in BAG_TEXTS]
    rows = [
        (bag_id, bag_id // 21, [EARLY, LATE, None][bag_id % 3], *pair)
        for bag_id, pair in enumerate(pairs)
    ]
    rng = random.Random(1)
    for bag_id in range(1000, 1060):
        bag = {element: rng.choice([1, 1, 1, 1, 2, 0]) for element in "stuvwxyz"} | {
            "w": rng.choice([1, 40, 2**31 - 1])
        }
        rows.append((bag_id, -1, LATE, json.dumps(bag), '{"w":1}'))
    return rows + rows[::7]


ASSERTION_LIST = (
    '[{"code":1.10,"status":"error","message":"100%s.","data":{"code":2.50,"a":[null]}},'
    '{"code":2,"status":"Success"},{"status":null,"pgroup":""},'
    '{"code":null,"status":"","message":null,"data":null},null,{"code":1e2,"status":"x","data":"null"}]'
)


def _make_assert_runs():
    return [
        (1, 1, LATE, ASSERTION_LIST),
        (2, 1, EARLY, "[]"),
        (3, 1, None, "[]"),
        (4, 2, None, ASSERTION_LIST),
        (5, 2, None, None),
        (6, 3, LATE, "[{"),
    ]


def _make_orders():
    prices = [
        0.1 + 0.2,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        1e7,
        2e23,
        123456.789e-9,
        None,
    ]
    return [
        (key, *row)
        for key, row in enumerate(
            _make_rows(
                14,
                [*range(12), None, 99],
                ["", " F", None],
                prices,
                [EARLY, LATE, None, datetime.min],
            )
        )
    ]
