"""Split CSV records into cells.

Spark's CSV parser requires a single schema and separator per scan and does not report a record's
cell count. Splitting with a column expression handles any number of unrelated files in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell is a run of plain text, quoted sections, and characters of a multi-character separator that do not start one.
_CELL_PATTERN_TEMPLATE = 'SEP((?:[^"SEP]++|"[^"]*+"?|(?!SEP).)*+)'


def split_cells(record: Column, separator: Column) -> Column:
    """Split a record into cells at separators outside double quotes.

    An unquoted empty cell is null and a quoted one is ''. Whitespace is preserved and backslashes are literal.
    """
    pattern = F.replace(
        F.lit(_CELL_PATTERN_TEMPLATE),
        F.lit("SEP"),
        F.concat(F.lit(r"\Q"), separator, F.lit(r"\E")),
    )
    return F.transform(
        F.regexp_extract_all(F.concat(separator, record), pattern), _unquote
    )


def quote_cell(cell: Column) -> Column:
    """Quote and escape a cell for CSV output. Null becomes an unquoted empty cell."""
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(quoted, F.lit(""))


def _unquote(raw: Column) -> Column:
    unquoted = F.replace(
        F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(raw.startswith('"') & raw.endswith('"'), unquoted).when(
        raw != "", raw
    )
