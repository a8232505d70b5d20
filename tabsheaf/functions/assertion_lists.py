"""Parse assertion lists: JSON arrays of `{code, status, message, pgroup, data}`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabsheaf.functions.json_text import read_json

DEFAULT_GROUP = "main"
# Report line template, formatted with code, group, status and message.
LINE_TEMPLATE = "* %s of %s: %s - %s."
ASSERTIONS_SCHEMA = (
    "array<struct<code:string,pgroup:string,status:string,message:string>>"
)
NUMERIC_CODE_PATTERN = r'("code"\s*:\s*)(-?[0-9][0-9.eE+-]*)'


def quote_numeric_codes(text: Column) -> Column:
    """Quote numeric codes in JSON text. Codes are labels, so 2.10 must not be parsed as the number 2.1."""
    return F.regexp_replace(text, NUMERIC_CODE_PATTERN, '$1"$2"')


def parse_assertion_items(assertions_json: Column) -> Column:
    return read_json(quote_numeric_codes(assertions_json), ASSERTIONS_SCHEMA)


def is_failure(assertion: Column) -> Column:
    return F.upper(assertion["status"]) != "SUCCESS"
