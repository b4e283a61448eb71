"""Column-name and row-presence rules shared by every tab."""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.functions.text import blank_to_null


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name, keeping inner spaces, order and values.

    Fails, naming the names involved, when two columns end up with the same name.
    """
    new = [name.strip().lower() for name in df.columns]
    clashes = {n for n, k in Counter(new).items() if k > 1}
    if clashes:
        detail = "; ".join(
            f"{n!r} from {[o for o, m in zip(df.columns, new) if m == n]}" for n in sorted(clashes)
        )
        raise ValueError(f"column names collide after normalizing: {detail}")
    return df.toDF(*new)


def drop_missing_required(df: DataFrame, required: list[str] | tuple[str, ...]) -> DataFrame:
    """Drop rows where any required column is null; empty or blank text is not missing.

    Written as ``IS NOT NULL`` predicates (rather than ``dropna``) so that a
    check on a stored column reaches the Parquet scan as a pushed filter.
    """
    if not required:
        return df
    present = [F.col(f"`{c}`").isNotNull() for c in required]
    return df.where(reduce(lambda a, b: a & b, present))


def require_nonempty(df: DataFrame, tab: str) -> DataFrame:
    """Pass the tab through unchanged, failing when it has no data rows.

    The check reads at most one row (``limit(1)`` stops the scan early).
    """
    if df.isEmpty():
        raise ValueError(f"tab {tab!r} has a header but no data rows")
    return df


def blanks_to_nulls(df: DataFrame) -> DataFrame:
    """Every text cell equal to the empty string becomes null; other cells are kept."""
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    if not text_cols:
        return df
    return df.select(
        *[blank_to_null(F.col(f"`{c}`")).alias(c) if c in text_cols else F.col(f"`{c}`") for c in df.columns]
    )
