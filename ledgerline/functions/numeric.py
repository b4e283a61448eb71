"""Reading numbers typed into spreadsheet cells.

A cell counts as a number only when, with surrounding spaces removed, it is a
plain decimal: optional sign, digits with at most one dot, optional exponent.
Decimal commas, currency signs, ``NaN``, ``inf`` and words are not numbers.
Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number: sign, digits with an optional dot (or a leading dot),
# optional exponent.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Whole number with an optional sign.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"

# Amounts are summed as decimals with this many places, so sums do not depend
# on partitioning or row order.
AMOUNT_SCALE = 4
AMOUNT_TYPE = "decimal(34,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number; null for null."""
    return F.trim(_col(c)).rlike(PLAIN_DECIMAL_PATTERN)


def to_numeric_or_null(c: Column | str) -> Column:
    """Text -> double; anything that is not a plain decimal, or too large for a double, becomes null. Never fails."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN) & (F.abs(text.cast("double")) < float("inf")), text.cast("double"))


def to_double_strict(c: Column | str, label: str | None = None) -> Column:
    """Text -> double; null and the empty string give null, anything else, or a number too large for a double, fails the job.

    The failure is raised by ``raise_error`` when the value is evaluated, so a
    plan that never reads the column never checks it.
    """
    col = _col(c).cast("string")
    text = F.trim(col)
    what = label or "value"
    return (
        F.when(col.isNull() | (col == F.lit("")), F.lit(None).cast("double"))
        .when(text.rlike(PLAIN_DECIMAL_PATTERN) & (F.abs(text.cast("double")) < float("inf")), text.cast("double"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{what} is not a plain decimal number: '"), col, F.lit("'")))
        )
    )


def rounded_amount(c: Column | str) -> Column:
    """Double -> decimal rounded to four places, the unit every sum in the reports uses."""
    return F.round(_col(c), AMOUNT_SCALE).cast(AMOUNT_TYPE)


def sum_amount(c: Column | str) -> Column:
    """Exact sum of rounded values, nulls skipped, 0.0 when all are null; returned as double."""
    return F.coalesce(F.sum(rounded_amount(c)), F.lit(0).cast(AMOUNT_TYPE)).cast("double")
