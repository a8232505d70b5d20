"""Typed views that expose a stored dataset as a regular DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsheaf.dataset import Dataset, Field
from tabsheaf.functions.field_types import cast_to_field_type
from tabsheaf.functions.json_text import unwrapped
from tabsheaf.operators.rows import (
    filter_dataset_chunks,
    explode_rows,
    with_rows_before,
)
from tabsheaf.plans.numbering import with_row_number
from tabsheaf.plans.sizing import repartition_small_scan


def typed_view(
    chunks: DataFrame,
    dataset: Dataset,
    columns: Sequence[str] = (),
    *,
    extras: Sequence[str] = (),
    strict: bool = False,
    keep_names: bool = False,
) -> DataFrame:
    """Return the dataset's stored rows with one typed column per field, or per name in `columns`.

    A type mismatch yields null, or raises an error if `strict`. `extras` selects metadata columns:
    the row position (`chunk_id`, `pos`, `row_no`) and the type mismatch count (`n_misfits`).
    `row_no` requires an extra pass over the chunks' row counts. With `keep_names`, columns use the
    original field names instead of SQL-safe ones.
    """
    fields_by_column = {field.column: field for field in dataset.fields}
    fields = [fields_by_column[column] for column in columns] or dataset.fields
    dataset_chunks = filter_dataset_chunks(chunks, dataset)
    repartitioned = repartition_small_scan(dataset_chunks, "chunk_id")
    rows = explode_rows(
        with_rows_before(repartitioned, counted_from=dataset_chunks)
        if "row_no" in extras
        else repartitioned
    )

    # Use separate projections so Spark computes each value once, however often the next projection references it.
    projections = [
        {"members": F.col("row").try_cast("map<string,variant>")},
        {
            _direct_col_name(field): _extract_cell(field, target_type)
            for field in fields
            if (target_type := _direct_cast_type(field))
        },
        {_text_col_name(field): _fallback_text(field) for field in fields},
        {_value_col_name(field): _parse_field(field) for field in fields},
    ]
    for projection in filter(None, projections):
        rows = rows.withColumns(projection)
    if "n_misfits" in extras:
        mismatch_flags = F.array(*[_is_type_mismatch(field) for field in fields])
        rows = rows.withColumn(
            "n_misfits", F.size(F.array_remove(mismatch_flags, False))
        )
    values = [
        _value_or_raise(field, dataset) if strict else _value_col_name(field)
        for field in fields
    ]
    names = [
        field.name if keep_names and field.name else field.column for field in fields
    ]
    return rows.select(*extras, *values).toDF(*extras, *names)


def key_sorted_view(
    chunks: DataFrame, dataset: Dataset, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the typed view with row numbers in stored order (`row_no`) and in typed key order (`sort_no`).

    Nulls sort last. Ties, and all rows of a dataset without a key, keep their stored order.
    """
    output_cols = (
        [field.column for field in dataset.fields] if columns is None else list(columns)
    )
    key_cols = [field.column for field in dataset.key]
    required_cols = list(dict.fromkeys(output_cols + key_cols))
    view = typed_view(chunks, dataset, required_cols, extras=["row_no"]).select(
        "row_no", *required_cols
    )
    if key_cols:
        view = with_row_number(
            view, "sort_no", [*map(F.asc_nulls_last, key_cols), "row_no"]
        )
    return view.select(
        "row_no",
        F.col("sort_no" if key_cols else "row_no").alias("sort_no"),
        *output_cols,
    )


def _direct_col_name(field: Field) -> str:
    return f"direct_{field.position}"


def _text_col_name(field: Field) -> str:
    return f"text_{field.position}"


def _value_col_name(field: Field) -> str:
    return f"value_{field.position}"


def _direct_cast_type(field: Field) -> str | None:
    """Return the type a cell can be cast to directly, or None if it must be parsed from text."""
    return field.spark_type or ("array<string>" if field.type == "array" else None)


def _extract_cell(field: Field, target_type: str) -> Column:
    by_position = F.try_variant_get("row", f"$[{field.position - 1}]", target_type)
    if field.name is None:
        return by_position
    return F.coalesce(
        by_position,
        F.try_element_at("members", F.lit(field.name)).try_cast(target_type),
    )


def _fallback_text(field: Field) -> Column:
    text = unwrapped(_extract_cell(field, "string"))
    return (
        F.when(F.col(_direct_col_name(field)).isNull(), text)
        if _direct_cast_type(field)
        else text
    )


def _parse_field(field: Field) -> Column:
    if field.spark_type:
        return F.col(_direct_col_name(field))
    from_text = cast_to_field_type(F.col(_text_col_name(field)), field.type)
    return (
        F.coalesce(F.transform(_direct_col_name(field), unwrapped), from_text)
        if _direct_cast_type(field)
        else from_text
    )


def _is_type_mismatch(field: Field) -> Column:
    return F.isnull(_value_col_name(field)) & F.isnotnull(_text_col_name(field))


def _value_or_raise(field: Field, dataset: Dataset) -> Column:
    message = F.concat(
        F.lit(f"{dataset.urn}: column {field.column} cannot read as {field.type}: "),
        _text_col_name(field),
    )
    return F.when(_is_type_mismatch(field), F.raise_error(message)).otherwise(
        F.col(_value_col_name(field))
    )
