"""String trimming, normalization and ordering."""

import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's trim and a plain \s do not match Unicode whitespace such as the no-break space.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def _normalize_char(char: str) -> str:
    return "".join(
        part
        for part in unicodedata.normalize("NFKD", char.upper())
        if unicodedata.category(part) != "Mn"
    )


_CHAR_REPLACEMENTS = {
    char: _normalize_char(char)
    for char in map(chr, range(256))
    if _normalize_char(char) != char
}
_SINGLE_CHAR_REPLACEMENTS = {
    char: replacement
    for char, replacement in _CHAR_REPLACEMENTS.items()
    if len(replacement) == 1
}
_MULTI_CHAR_REPLACEMENTS = {
    char: replacement
    for char, replacement in _CHAR_REPLACEMENTS.items()
    if len(replacement) != 1
}


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    return F.regexp_replace(
        text,
        rf"^{WHITESPACE_PATTERN}+|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def is_blank(text: Column) -> Column:
    return text.rlike(rf"^{WHITESPACE_PATTERN}*+\z")


def fold_text(text: Column) -> Column:
    """Normalize case, accents and whitespace in Latin-1 text: `` Radiação  (m²)`` becomes ``RADIACAO (M2)``.

    Spark has no built-in Unicode normalization, so uppercasing, NFKD decomposition and combining mark removal are
    precomputed for each Latin-1 character and applied as a translation table.
    """
    normalized = F.translate(
        strip(text),
        "".join(_SINGLE_CHAR_REPLACEMENTS),
        "".join(_SINGLE_CHAR_REPLACEMENTS.values()),
    )
    for char, replacement in _MULTI_CHAR_REPLACEMENTS.items():
        normalized = F.replace(normalized, F.lit(char), F.lit(replacement))
    return F.regexp_replace(normalized, f"{WHITESPACE_PATTERN}+", " ")


def ordinal(label: Column, ordered_labels: Iterable[str]) -> Column:
    """Return the 1-based position of ``label`` in ``ordered_labels``, or null if it is not found."""
    return F.nullif(
        F.array_position(F.lit(list(ordered_labels)), label), F.lit(0)
    ).cast("int")


def look_up(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small mapping, returning null if there is no exact match."""
    keys, values = (
        F.lit(list(items)).cast("array<string>")
        for items in (mapping.keys(), mapping.values())
    )
    return F.try_element_at(F.map_from_arrays(keys, values), key)
