from datetime import date
from pathlib import Path

from tabsheaf import Store
from tabsheaf.sources.tables import (
    CATALOG_REQUESTS,
    DELIVERIES,
    PACKAGES,
    RECORDS,
    read_table,
)
from tabsheaf.streaming import records, registrations, totals
from tests.awkward import EARLY, LATE
from tests.comparing import assert_same_rows


def append_and_run_job(store, input_dir, schema, rows, job):
    """Append rows to the input directory, run the job on all available data with a reopened store, and return that store."""
    spark = store.spark
    if rows:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            str(input_dir)
        )
    reopened = Store(spark, store.tables.folder)
    job(spark.readStream.schema(schema).parquet(str(input_dir)), reopened).trigger(
        availableNow=True
    ).start().awaitTermination()
    return reopened


def test_bags_are_counted_exactly_once_across_batches_and_replays(store, tmp_path):
    def run_stream(*rows):
        schema = "bag_id bigint, seen_at timestamp_ntz, bag string"
        return append_and_run_job(
            store, tmp_path / "in", schema, rows, totals.sum_daily_bags
        ).tables.read(totals.DAILY_BAGS)

    first_bag = (1, LATE, '{"a":1,"b":null}')
    run_stream(first_bag)
    # Simulate a crash after the store commit: without its checkpoint commit file, Spark replays the batch.
    for commit_file in Path(store.tables.folder.removeprefix("file:")).glob(
        "checkpoints/*/commits/*"
    ):
        commit_file.unlink()
    assert_same_rows(run_stream().drop("seen_on"), [("a", 1, 1), ("b", None, 1)])
    totals_df = run_stream(first_bag, (2, LATE, '{"b":2}'), (3, EARLY, '{"a":5}'))
    assert_same_rows(
        totals_df,
        [
            (date(2024, 3, 10), "a", 1, 1),
            (date(2024, 3, 10), "b", 2, 2),
            (date(2024, 1, 1), "a", 5, 1),
        ],
    )


def test_late_or_duplicate_request_does_not_overwrite_newer_request(store, tmp_path):
    def run_stream(*rows):
        return append_and_run_job(
            store,
            tmp_path / "in",
            CATALOG_REQUESTS.schema,
            rows,
            registrations.upsert_registrations,
        )

    original_entry = store.catalog.where("urn = 'p1'").first()
    invalid_request = (9, LATE, "Bad", "x", None, None)
    run_stream(
        (1, LATE, "", "P1", "bag", None),
        (2, None, "fresh", "a", "bag", None),
        invalid_request,
    )
    updated_store = run_stream(
        (3, EARLY, "", "p1", "json-ld", "{}"),
        (4, None, "fresh", "A", "tab-aoo", "{}"),
        invalid_request,
    )
    assert updated_store.catalog.where(
        "urn = 'p1'"
    ).first().asDict() == original_entry.asDict() | {"layout": "bag", "info": None}
    assert (
        updated_store.dataset("fresh:a").layout == "tab-aoo"
        and updated_store.namespaces.where("ns_name = 'fresh'").count() == 1
    )
    assert (
        updated_store.catalog.select("dataset_id").distinct().count()
        == store.catalog.count() + 1
    )
    assert_same_rows(
        updated_store.tables.read(registrations.REJECTED_REQUESTS).select(
            "request_id", "fault"
        ),
        [(9, "bad_namespace")],
    )


def test_load_records_casts_valid_rows_and_quarantines_invalid_rows(
    spark, awkward_dir, empty_store, tmp_path
):
    deliveries_df = spark.createDataFrame(
        [(7, "/rooted/package/a.csv", LATE)], DELIVERIES.schema
    )
    for _ in range(2):
        records.register_feeds(
            empty_store, read_table(spark, awkward_dir, PACKAGES), deliveries_df
        )
    rows = [
        (7, 0, "id,name"),
        (7, 1, "01,a"),
        (7, 2, "x,b"),
        (7, 3, "2"),
        (8, 1, "other file"),
    ]
    loaded_store = append_and_run_job(
        empty_store, tmp_path / "in", RECORDS.schema, rows, records.load_records
    )
    assert_same_rows(loaded_store.chunks.select("j"), [['[[1,"a"]]']])
    assert_same_rows(loaded_store.view("a_1"), [(1, "a")])
    assert_same_rows(
        loaded_store.tables.read(records.QUARANTINE),
        [(1, 2, "x,b", "type", 1), (1, 3, "2", "width", None)],
    )
