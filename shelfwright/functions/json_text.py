"""Strict JSON parsing and null-preserving JSON serialization.

Spark's parser coerces any value to a string, so it can't distinguish `1` from `"1"` or null from
missing, and it rejects long numbers and field names. To work around this, every string, number and
null is rewritten before parsing as a string prefixed with a one-character type tag.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    from_json,
    get,
    left,
    lit,
    octet_length,
    regexp_extract_all,
    rtrim,
    substr,
    transform,
    when,
)

from shelfwright.functions.reuse import let

WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_UNLIMITED_LENGTH = str(2**31 - 1)
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
    "maxStringLen": _UNLIMITED_LENGTH,
    "maxNestingDepth": _UNLIMITED_LENGTH,
}
_STRING_TAG, _NUMBER_TAG, _NULL_TAG = "$", "#", "~"

# JSON grammar for strings and numbers. A field name token includes its colon. An invalid token
# start consumes the rest of the input and yields an empty token.
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?+\d++)?+"
_TOKEN_PATTERN = (
    rf'(?s)({_STRING_PATTERN}(?:[ \t\r\n]*+:)?+|{_NUMBER_PATTERN}|null|[^"\d:n-]++)|.++'
)
# A field name over this many bytes can't match a requested field, even if it is fully escaped.
_MAX_FIELD_NAME_LENGTH = 10_000


def to_json(value: Column) -> Column:
    """Serialize a value to single-line JSON, including null fields."""
    return F.to_json(value, WRITE_OPTIONS)


def parse_json_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse fields into a struct of tagged values; null unless the text is exactly one JSON object.

    A missing field is SQL null, which is distinct from a field set to JSON null. Spark stops
    parsing after the first value, so the text is wrapped in an array that ends with a sentinel. The
    sentinel is the second element only if the object has no trailing content. It has no type tag,
    so the input can't spoof it.
    """
    tagged = array_join(
        transform(regexp_extract_all(text, lit(_TOKEN_PATTERN)), _tag_token), ""
    )
    wrapped = concat(lit('{"_sealed":['), tagged, lit(',{"_seal":"seal"}]}'))
    fields_ddl = ", ".join(f"`{name}`: string" for name in field_names)
    schema = f"_sealed array<struct<{fields_ddl}, _seal: string>>, _malformed string"

    def unwrap(parsed: Column) -> Column:
        values = parsed["_sealed"]
        is_valid = parsed["_malformed"].isNull() & (get(values, 1)["_seal"] == "seal")
        return when(is_valid, get(values, 0))

    return let(from_json(wrapped, schema, _READ_OPTIONS), unwrap)


def string_value(field: Column) -> Column:
    """Return the field's value if it is a JSON string, otherwise null."""
    return _untag_value(field, _STRING_TAG)


def number_value(field: Column, decimal_type: str) -> Column:
    """Round the field to `decimal_type`; return null if it is not a JSON number or overflows."""

    def to_decimal(number_text: Column) -> Column:
        # Skip the cast for extreme magnitudes, as expanding their digits could stall the task.
        magnitude = F.abs(number_text.try_cast("double"))
        return (
            when(magnitude < 1e-40, "0")
            .when(magnitude < 1e40, number_text)
            .try_cast(decimal_type)
        )

    return let(_untag_value(field, _NUMBER_TAG), to_decimal)


def is_optional_string(field: Column) -> Column:
    """Check whether the field is missing, JSON null or a JSON string."""
    return field.isNull() | (field == _NULL_TAG) | field.startswith(_STRING_TAG)


def _tag_token(token: Column) -> Column:
    is_too_long = octet_length(rtrim(token, lit(" \t\r\n:"))) > _MAX_FIELD_NAME_LENGTH
    is_number = lit("-0123456789").contains(left(token, lit(1)))
    return (
        when(token == "", "malformed")
        .when(token.endswith(":"), when(is_too_long, '"":').otherwise(token))
        .when(
            token.startswith('"'), concat(lit(f'"{_STRING_TAG}'), substr(token, lit(2)))
        )
        .when(token == "null", f'"{_NULL_TAG}"')
        .when(is_number, concat(lit(f'"{_NUMBER_TAG}'), token, lit('"')))
        .otherwise(token)
    )


def _untag_value(field: Column, tag: str) -> Column:
    return when(field.startswith(tag), substr(field, lit(2)))
