"""Line and CSV record readers that track file order and can split a single large file across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsheaf.functions.arrays import collect_sorted_by
from tabsheaf.plans.joins import lookup_join
from tabsheaf.plans.numbering import with_prefix_sum, with_group_offset
from tabsheaf.plans.scratch import materialize
from tabsheaf.storage.files import is_hidden, without_wildcards

# Broadcast lookup tables up to this size to avoid an expensive shuffle of the lines.
_BROADCAST_THRESHOLD_BYTES = 64 << 20
_LINES_PER_STEP = 4096
_LINE_KEY = ["file_start", "line_no"]
# Matches a line whose unpaired quote follows a letter or digit, as in `5" nail`, and so does not open a quoted cell.
_STRAY_QUOTE_PATTERN = r'\A(?:[^"]*+"[^"]*+")*+[^"]*+(?<=[\p{L}\p{N}])"'


def read_lines(
    spark: SparkSession, paths: Sequence[str], recursive: bool = False
) -> DataFrame:
    """Return `(uri, line_no, file_start, line)` for each LF-delimited line in the given files and folders.

    `line_no` is zero-based within each file, and `file_start` is the number of lines in the files whose
    names sort earlier. Lines are materialized once to keep their input splits stable, and are never shuffled.
    """
    return _read_numbered_lines(spark, paths, recursive).select(
        "uri", "line_no", "file_start", "line"
    )


def read_csv_records(
    spark: SparkSession, paths: Sequence[str], recursive: bool = False
) -> DataFrame:
    """Return `(uri, line_no, file_start, record_text)` for CSV files whose quoted cells may contain newlines.

    Spark's built-in multiline reader uses a single task per file. Multiline records start and end
    exactly at lines with an odd number of quotes, so this reader pairs those boundaries in a narrow
    table and groups only the lines they span. A record has the `line_no` of its first line and may
    be of any length. An unclosed quote, or a stray quote that would merge lines, produces a single
    record with a null `record_text`.
    """
    lines = _read_numbered_lines(spark, paths, recursive)
    spans = _find_multiline_spans(lines)
    records = lines.select("uri", "line_no", "file_start", "line")
    if not spans.isEmpty():
        tagged_lines = lookup_join(
            records,
            spans,
            _LINE_KEY,
            "left",
            spread_by=["line_no"],
            max_broadcast_bytes=_BROADCAST_THRESHOLD_BYTES,
        )
        multiline_records = (
            tagged_lines.where("is_sound or line_no = first_no")
            .groupBy("uri", "file_start", "first_no", "is_sound")
            .agg(
                F.when(
                    F.col("is_sound"),
                    F.array_join(collect_sorted_by("line", by="line_no"), "\n"),
                ).alias("line")
            )
            .withColumnRenamed("first_no", "line_no")
        )
        records = (
            tagged_lines.where("first_no is null")
            .select(*records.columns)
            .union(multiline_records.select(*records.columns))
        )
    return records.withColumn(
        "record_text", _strip_carriage_return(F.col("line"))
    ).drop("line")


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _read_numbered_lines(
    spark: SparkSession, paths: Sequence[str], recursive: bool
) -> DataFrame:
    if hidden_path := next(filter(is_hidden, paths), None):
        raise ValueError(
            f"Spark would skip {hidden_path}, whose name starts with '_' or '.'"
        )
    line = F.col("value")
    has_unpaired_quote = (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    ) % 2 == 1
    raw_lines = spark.read.text(
        [without_wildcards(path) for path in paths],
        lineSep="\n",
        recursiveFileLookup=recursive,
    )
    lines = materialize(
        raw_lines.select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("id"),
            line.alias("line"),
            F.when(has_unpaired_quote, line.rlike(_STRAY_QUOTE_PATTERN)).alias(
                "odd_quote_is_stray"
            ),
        )
    )
    # Zero-pad numbers in file names for natural sort order, so 'part-9' precedes 'part-10'.
    sortable_uri = F.regexp_replace(
        F.regexp_replace("uri", "[0-9]+", "0" * 20 + "$0"), "0*([0-9]{20,})", "$1"
    )
    splits = lines.groupBy("uri", "split").agg(
        F.count("*").alias("count"), F.min("id").alias("first_id")
    )
    file_window = Window.partitionBy("uri")
    offsets = with_group_offset(splits, "start", [sortable_uri, "uri", "split"]).select(
        "uri",
        "split",
        F.min("start").over(file_window).alias("file_start"),
        F.sum("count").over(file_window).alias("n_lines"),
        (F.col("start") - F.min("start").over(file_window) - F.col("first_id")).alias(
            "shift"
        ),
    )
    lines_with_offsets = lookup_join(
        lines,
        materialize(offsets),
        ["uri", "split"],
        spread_by=["id"],
        max_broadcast_bytes=_BROADCAST_THRESHOLD_BYTES,
    )
    return lines_with_offsets.withColumn("line_no", F.col("id") + F.col("shift"))


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return `(file_start, line_no, first_no, is_sound)` for each line of a multiline or unterminated record."""
    boundaries = lines.where("odd_quote_is_stray is not null").drop("line")
    numbered_boundaries = with_prefix_sum(
        boundaries,
        "n_before",
        weight=F.lit(1),
        group=["file_start"],
        position="line_no",
    )
    is_closed = F.count("*") == 2
    spans = numbered_boundaries.groupBy(
        "file_start", "n_lines", F.shiftright("n_before", 1)
    ).agg(
        F.min("line_no").alias("first_no"),
        F.when(is_closed, F.max("line_no"))
        .otherwise(F.col("n_lines") - 1)
        .alias("last_no"),
        (is_closed & ~F.min_by("odd_quote_is_stray", "line_no")).alias("is_sound"),
    )
    # An unclosed quote may span billions of lines, so explode in two steps to limit array size.
    line_ranges = spans.withColumn(
        "step", F.explode(F.sequence("first_no", "last_no", F.lit(_LINES_PER_STEP)))
    )
    line_no = F.explode(
        F.sequence("step", F.least(F.col("step") + _LINES_PER_STEP - 1, "last_no"))
    )
    return materialize(
        line_ranges.select(
            "file_start", line_no.alias("line_no"), "first_no", "is_sound"
        )
    )
