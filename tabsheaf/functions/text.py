"""Column functions for normalizing free text."""

from __future__ import annotations

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Term delimiters: these punctuation marks, or a hyphen or en dash surrounded by whitespace.
_PUNCTUATION = r'+/,;:(){}\[\]="'
TERM_BREAK_PATTERN = rf"\s*+[{_PUNCTUATION}][{_PUNCTUATION}\s]*+|\s++[-–]\s++"
# Word delimiters: whitespace and pipes, including a lone period or apostrophe between them.
WORD_BREAK_PATTERN = r"[\s|]++(?:[.'][\s|]++)?"
TERM_SEPARATOR = " , "
MAX_TERM_LENGTH = 320
PREVIEW_LENGTH = 60


def normalize_term(
    text: Column,
    word_separator: str = " ",
    max_length: int = MAX_TERM_LENGTH,
    term_separator: str = TERM_SEPARATOR,
) -> Column:
    """Standardize text for use as a join or grouping key: 'Rio - Grande (Sul)' gives 'rio , grande , sul'.

    Accents, underscores and hyphens inside words survive.
    """
    terms = F.btrim(
        F.regexp_replace(text, TERM_BREAK_PATTERN, _escape_replacement(term_separator)),
        F.lit(" ,"),
    )
    words = F.btrim(
        F.regexp_replace(
            terms, WORD_BREAK_PATTERN, _escape_replacement(word_separator)
        ),
        F.lit(word_separator),
    )
    return F.substring(F.lower(words), 1, max_length)


def _escape_replacement(replacement: str) -> str:
    return re.sub(r"([\\$])", r"\\\1", replacement)


def preview(text: Column, length: int = PREVIEW_LENGTH) -> Column:
    """Truncate text to `length` characters, appending '...' if it was longer."""
    return F.when(
        F.length(text) > length, F.concat(F.substring(text, 1, length), F.lit("..."))
    ).otherwise(text)


def strip_accents(text: Column) -> Column:
    """Remove the combining marks of the text's canonical decomposition and replace 'ß' with 'ss'."""
    unaccented = F.regexp_replace(
        F.translate(text, *accented_and_plain_letters()), r"\p{M}+", ""
    )
    return F.replace(unaccented, F.lit("ß"), F.lit("ss"))


@cache
def accented_and_plain_letters() -> tuple[str, str]:
    """Return two aligned strings: all characters that decompose into a base plus combining marks, and their bases."""
    accented_to_base = {}
    for letter in filter(unicodedata.decomposition, map(chr, range(0x20000))):
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks and all(unicodedata.category(mark).startswith("M") for mark in marks):
            accented_to_base[letter] = base
    return "".join(accented_to_base), "".join(accented_to_base.values())
