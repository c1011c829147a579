"""String cleaning and comparison."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    base64,
    coalesce,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    transform,
    translate,
    try_validate_utf8,
    unbase64,
    when,
)


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string; `$` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only removes spaces."""
    return regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def split_outside_quotes(line: Column | str) -> Column:
    """Split on commas preceded by an even number of quotes. The line must not contain a newline."""

    def mark_delimiters(segment: Column, quotes_before: Column) -> Column:
        return when(quotes_before % 2 == 0, translate(segment, ",", "\n")).otherwise(
            segment
        )

    return split(array_join(transform(split(line, '"'), mark_delimiters), '"'), "\n")


def extract_distinct_words(text: Column | str) -> Column:
    """Return the sorted, distinct, lowercased words (runs of letters and decimal digits)."""
    words = regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0)
    return sort_array(array_distinct(transform(words, lambda word: lower(word))))


def to_base64(text: Column) -> Column:
    """Encode UTF-8 text as padded, single-line base64; Spark wraps its output at 76 characters."""
    return replace(base64(text.cast("binary")), lit("\r\n"), lit(""))


def is_base64(text: Column) -> Column:
    """Check whether the entire string is standard padded base64."""
    return (octet_length(text) % 4 == 0) & is_full_match(text, "[A-Za-z0-9+/]*+={0,2}")


def from_base64(text: Column) -> Column:
    """Decode strict base64 to a string; return null for invalid base64 or UTF-8."""
    return when(is_base64(text), try_validate_utf8(unbase64(text).cast("string")))


def get_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*[when(cond, name) for name, cond in conditions.items()])
    )
