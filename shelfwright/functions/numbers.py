"""Rounding and aggregation of money and quantities. Ties always round away from zero (HALF_UP)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_number, greatest, lit, log1p, when

MONEY_TYPE = "decimal(20,2)"
AMOUNT_TYPE = "decimal(38,4)"


def round_to_cents(value: Column | str) -> Column:
    """Round a monetary value to two decimal places."""
    return F.round(value, 2).cast(MONEY_TYPE)


def whole(value: Column | str) -> Column:
    """Round a quantity to the nearest integer; a plain cast would truncate it."""
    return F.round(value, 0).cast("int")


def format_quantity(value: Column | str) -> Column:
    """Format a quantity like `-1,235`, rounding first because `format_number` uses HALF_EVEN."""
    return format_number(whole(value), 0)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_amount(value: Column | str) -> Column:
    """Cast an unrounded value to the decimal type used in reports, replacing null with 0."""
    return coalesce_zero(value).cast(AMOUNT_TYPE)


def sum_amount(value: Column | str) -> Column:
    """Aggregate function: return the unrounded sum, or 0 if there are no non-null values."""
    return to_amount(F.sum(value))


def log1p_clipped(value: Column | str) -> Column:
    """Compute ln(1 + x) to scale amounts for models, treating nulls and negatives as 0."""
    return log1p(greatest(coalesce_zero(value), lit(0)))


def parse_int(text: Column) -> Column:
    """Parse ASCII digits with optional sign and outer spaces as a 32-bit int; null if invalid."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int"))
