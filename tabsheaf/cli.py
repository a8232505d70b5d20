"""Command-line interface: `python -m tabsheaf STORE COMMAND ...`."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tabsheaf.dataset import UnknownDataset
from tabsheaf.jobs import catalog, export, load, manifest, merge
from tabsheaf.jobs.compact import compact_datasets
from tabsheaf.jobs.convert import convert_to_arrays
from tabsheaf.jobs.publish import export_packages
from tabsheaf.operators import assertions, validation
from tabsheaf.operators.keys import discover_keys
from tabsheaf.session import build_session
from tabsheaf.sources.inbox import FileInbox
from tabsheaf.sources.packages import fruitless_entries
from tabsheaf.sources.tables import create_local_dataframe
from tabsheaf.storage.files import HadoopPath
from tabsheaf.store import Store

Handler = Callable[[Store, argparse.Namespace], None]


def _show_table(title: str, df: DataFrame, options: argparse.Namespace) -> None:
    print(title)
    df.show(options.rows, truncate=False)


def _handle_load(store: Store, options: argparse.Namespace) -> None:
    """Load all packages and CSV files of a manifest; run it again to resume."""
    inbox = FileInbox.from_manifest_file(store.spark, options.manifest)
    default_namespace = options.default_namespace or inbox.wants_default_namespace
    _show_table(
        "Entries that select nothing",
        fruitless_entries(inbox.manifest, inbox.packages),
        options,
    )
    for label, job in (
        ("Resources", manifest.load_packages),
        ("Undescribed files", manifest.load_undescribed),
    ):
        results_df = job(
            store, inbox, default_namespace=default_namespace, waves=options.waves
        )
        failures_df = results_df.where("status != 'loaded'").select(
            "file_path", "urn", "status", "problem"
        )
        _show_table(f"{label} that were not loaded", failures_df, options)
    if options.diagram or inbox.wants_diagram:
        diagram_dir = (
            options.diagram
            or f"{store.tables.folder}/diagrams/{store.tables.version.number}"
        )
        if options.diagram or not HadoopPath(store.spark, diagram_dir).exists():
            export.export_diagram(store, diagram_dir)
        print(f"The diagram is in {diagram_dir}")
    _handle_summary(store, options)


def _handle_load_csv(store: Store, options: argparse.Namespace) -> None:
    """Replace or extend the rows of a registered dataset from a CSV file or folder."""
    load.load_csv(
        store,
        options.urn,
        options.path,
        header=options.header,
        separator=options.separator,
        append=options.append,
    )


def _handle_fill(store: Store, options: argparse.Namespace) -> None:
    """Replace or extend the rows of a registered dataset from a query."""
    load.fill_dataset(
        store, options.urn, options.statement, "append" if options.append else "replace"
    )


def _handle_summary(store: Store, options: argparse.Namespace) -> None:
    """Show the datasets and the size of each namespace."""
    _show_table("Datasets", store.summary().orderBy("urn"), options)
    _show_table("Namespaces", store.size().orderBy("ns_name"), options)


def _handle_sql(store: Store, options: argparse.Namespace) -> None:
    """Run SQL over the typed and catalog views, and show or export the result."""
    if options.output:
        export.export_query(store, options.statement, options.output, options.format)
    else:
        _show_table("Result", store.sql(options.statement), options)


def _handle_validate(store: Store, options: argparse.Namespace) -> None:
    """Check the structure, types, keys and rules of one dataset or of all."""
    tables = store.chunks, store.catalog
    if options.urn:
        dataset_id = store.dataset(options.urn).dataset_id
        tables = [table.where(table.dataset_id == dataset_id) for table in tables]
    _show_table(
        "Structure", validation.check_structure(*tables).where("n_failed > 0"), options
    )
    _show_table("Misfit cells", validation.find_type_mismatches(*tables), options)
    _show_table("Repeated keys", validation.find_duplicate_keys(*tables), options)
    _show_table(
        "Broken rules",
        assertions.check_declared_rules(*tables).where("n_failed > 0"),
        options,
    )


def _handle_merge(store: Store, options: argparse.Namespace) -> None:
    """Move the sources' rows into a target and delete the sources, or copy them into a new dataset."""
    if options.new:
        print(merge.copy_to_new(store, options.sources, options.new))
    else:
        merge.merge_into(store, options.sources, options.into)


def _handle_convert(store: Store, options: argparse.Namespace) -> None:
    """Convert the datasets whose rows are objects to the array layouts."""
    _show_table(
        "Converted, unless a reason is given", convert_to_arrays(store), options
    )


def _handle_keys(store: Store, options: argparse.Namespace) -> None:
    """Find the fields and pairs of fields that identify each dataset's rows."""
    keys_df = discover_keys(store.chunks, store.catalog).join(
        store.catalog.select("dataset_id", "urn"), "dataset_id"
    )
    _show_table(
        "Possible keys", keys_df.orderBy("urn", "first_pos", "last_pos"), options
    )


def _handle_drop(store: Store, options: argparse.Namespace) -> None:
    """Remove datasets and their rows."""
    catalog.drop_datasets(
        store,
        create_local_dataframe(
            store.spark, [[urn] for urn in options.urns], "urn string"
        ),
    )


def _handle_compact(store: Store, options: argparse.Namespace) -> None:
    """Repack the datasets whose rows lie in many small chunks."""
    _show_table("Repacked", compact_datasets(store), options)


def _handle_export(store: Store, options: argparse.Namespace) -> None:
    """Write a dataset, or without a URN the catalog, into a folder."""
    if options.urn:
        print(export.export_dataset(store, options.urn, options.folder, options.format))
    else:
        export.export_catalog(store, options.folder)


def _handle_publish(store: Store, options: argparse.Namespace) -> None:
    """Write all tabular datasets into a folder as data packages."""
    _show_table("Left out", export_packages(store, options.folder), options)


def _handle_diagram(store: Store, options: argparse.Namespace) -> None:
    """Write some datasets, or all, into a folder as class-diagram text."""
    export.export_diagram(store, options.folder, options.urns or None)


def _handle_unused_files(store: Store, options: argparse.Namespace) -> None:
    """List the data files that the newest version does not use."""
    print(*store.tables.unused_files(), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabsheaf", description="Keep many CSV datasets in one Spark table."
    )
    parser.add_argument("store", help="the store's folder")
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of each table to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Handler) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser.add_argument

    add_argument = add_command("load", _handle_load)
    add_argument("manifest")
    add_argument(
        "--default-namespace",
        action="store_true",
        help="put all datasets in the namespace ''",
    )
    add_argument("--waves", type=int, default=1, help="commit in this many steps")
    add_argument(
        "--diagram", help="write the loaded catalog into this folder as a class diagram"
    )
    add_argument = add_command("load-csv", _handle_load_csv)
    add_argument("urn")
    add_argument("path")
    add_argument("--header", action=argparse.BooleanOptionalAction, default=True)
    add_argument("--separator", default=",")
    add_argument("--append", action="store_true")
    add_argument = add_command("fill", _handle_fill)
    add_argument("urn")
    add_argument("statement")
    add_argument("--append", action="store_true")
    add_command("summary", _handle_summary)
    add_argument = add_command("sql", _handle_sql)
    add_argument("statement")
    add_argument("--output", help="write the whole result into this folder")
    add_argument("--format", choices=["csv", "text"], default="csv")
    add_command("validate", _handle_validate)("urn", nargs="?")
    add_argument = add_command("merge", _handle_merge)
    add_argument("sources", nargs="+")
    destination_group = subparsers.choices["merge"].add_mutually_exclusive_group(
        required=True
    )
    destination_group.add_argument("--into", help="the URN of the target")
    destination_group.add_argument("--new", help="the name of the new dataset")
    add_command("convert", _handle_convert)
    add_command("keys", _handle_keys)
    add_command("drop", _handle_drop)("urns", nargs="+")
    add_command("compact", _handle_compact)
    add_argument = add_command("export", _handle_export)
    add_argument("folder")
    add_argument("urn", nargs="?")
    add_argument(
        "--format", choices=["csv", "json-arrays", "json-objects"], default="csv"
    )
    add_command("publish", _handle_publish)("folder")
    add_argument = add_command("diagram", _handle_diagram)
    add_argument("folder")
    add_argument("urns", nargs="*")
    add_command("unused-files", _handle_unused_files)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    try:
        options.handler(Store(build_session(), options.store), options)
    except (
        UnknownDataset,
        load.BadRecord,
        merge.MergeRejectedError,
        AnalysisException,
    ) as exc:
        raise SystemExit(f"{type(exc).__name__}: {exc}") from exc
