"""Text rules for names, codes and tiers typed into spreadsheet cells."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The Python functions below run inside executor tasks; ship them by value
# so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Unicode white space, including the non-breaking spaces that spreadsheets keep.
_WHITE_SPACE_CLASS = r"(?U)\s"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_case(c: Column | str) -> Column:
    """Every character to its Unicode upper case; no trimming."""
    return F.upper(_col(c))


def capitalize(c: Column | str) -> Column:
    """First character upper case, all the others lower case; not word by word, no trimming."""
    col = _col(c)
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 2147483647)))


def is_blank(c: Column | str) -> Column:
    """True for text that is empty or only white space (non-breaking space included)."""
    return _col(c).rlike(r"(?U)^\s*$")


def blank_to_null(c: Column | str) -> Column:
    """The empty string becomes null; every other value is kept as typed."""
    col = _col(c)
    return F.when(col != F.lit(""), col)


def state_key(c: Column | str) -> Column:
    """State code compared without case or surrounding spaces; empty gives null."""
    key = F.upper(F.trim(_col(c)))
    return F.when(key != F.lit(""), key)


@pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def name_key(c: Column | str) -> Column:
    """Person-name key: Unicode NFC, white space trimmed and collapsed, lower case; empty gives null.

    Spark has no built-in Unicode normalization, so NFC runs in an Arrow-batched
    pandas UDF; the rest is built-in.
    """
    collapsed = F.regexp_replace(_nfc(_col(c)), r"(?U)\s+", " ")
    key = F.lower(F.regexp_replace(collapsed, r"^ | $", ""))
    return F.when(key != F.lit(""), key)
