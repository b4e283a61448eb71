"""Spreadsheet tabs: header-first text exports, header checks and types read from the values.

A tab arrives as one or more header-first comma-separated files (fields with
commas, quotes or line breaks quoted, inner quotes doubled).  Every cell is
read as text; an empty field is null.  Files are read in parallel, one task
per file (a quoted line break means a file cannot be split safely).
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StringType

from ledgerline.functions.numeric import PLAIN_DECIMAL_PATTERN, WHOLE_NUMBER_PATTERN
from ledgerline.functions.text import blank_to_null
from ledgerline.tabs import KNOWN_HEADERS

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def export_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The different headers of the export files under ``path``, repeated names kept, each with the files that have it.

    A header is the first line of its file.  Files without a line are left out.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        "value", "_metadata.file_path", F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    first = lines.groupBy("file_path").agg(F.min_by("value", "place").alias("header")).orderBy("file_path").collect()
    headers: dict[tuple[str, ...], list[str]] = {}
    for row in first:
        names = next(csv.reader([row["header"].removeprefix("\ufeff")]), [])
        headers.setdefault(tuple(names), []).append(row["file_path"])
    return headers


def read_tab_exports(spark: SparkSession, path: str, tab: str | None = None) -> DataFrame:
    """All rows of all export files under ``path``; each cell in the column that its own file's header names, as text.

    Files may order their columns differently.  A column that only some files have is
    null in the rows of the others.  With ``tab``, every file must hold each of the
    tab's known headers once, and a file that repeats any other name keeps only the
    known ones; without it, a repeated name is an error.
    """
    headers = export_headers(spark, path)
    if not headers:
        raise ValueError(f"no export files with a header under {path!r}")
    read = []
    for names in sorted(headers, key=lambda h: (-len(headers[h]), h)):
        if tab is None and len(set(names)) < len(names):
            raise ValueError(f"{headers[names][0]} repeats a header name: {', '.join(names)}")
        positions = ", ".join(f"c{i} string" for i in range(len(names)))
        rows = spark.read.schema(positions).options(**CSV_OPTIONS).csv(headers[names]).toDF(*names)
        read.append(rows if tab is None else keep_expected_columns(rows, tab, always=True))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), read)


def keep_expected_columns(df: DataFrame, tab: str, always: bool = False) -> DataFrame:
    """When a header name repeats, keep exactly the tab's known columns, in known order.

    Fails if the tab is unknown, or a known header is absent or appears more
    than once.  Without repeated names the tab passes through unchanged; with
    ``always`` its known headers are checked all the same.
    """
    raw = df.columns
    repeats = len(set(raw)) < len(raw)
    if not repeats and not always:
        return df
    expected = KNOWN_HEADERS.get(tab)
    if expected is None:
        raise ValueError(f"tab {tab!r} has no known header list")
    positions = {}
    for name in expected:
        found = [i for i, c in enumerate(raw) if c == name]
        if len(found) != 1:
            state = "missing" if not found else f"repeated {len(found)} times"
            raise ValueError(f"tab {tab!r}: expected header {name!r} is {state}")
        positions[name] = found[0]
    if not repeats:
        return df
    positional = df.toDF(*[f"__c{i}" for i in range(len(raw))])
    return positional.select(*[F.col(f"__c{positions[n]}").alias(n) for n in expected])


def _type_counts(df: DataFrame) -> DataFrame:
    """One row: the tab's row count and, per text column, non-empty, whole-number and decimal cells."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        if isinstance(f.dataType, StringType):
            value = blank_to_null(F.col(f"`{f.name}`"))
            text = F.trim(value)
            whole = text.rlike(WHOLE_NUMBER_PATTERN) & text.try_cast("bigint").isNotNull()
            aggs += [
                F.count(value).alias(f"n{i}"),
                F.count_if(whole).alias(f"w{i}"),
                F.count_if(text.rlike(PLAIN_DECIMAL_PATTERN)).alias(f"d{i}"),
            ]
    return df.agg(*aggs)


def _decisions(df: DataFrame) -> list:
    """Per column: (name, 1-based position, type expression over the counts row)."""
    out = []
    for i, f in enumerate(df.schema.fields):
        if isinstance(f.dataType, IntegralType):
            kind = F.lit("bigint")
        elif isinstance(f.dataType, FractionalType):
            kind = F.lit("double")
        elif isinstance(f.dataType, StringType):
            n, w, d = F.col(f"n{i}"), F.col(f"w{i}"), F.col(f"d{i}")
            kind = F.when(n == 0, "string").when(w == n, "bigint").when(d == n, "double").otherwise("string")
        else:
            kind = F.lit(f.dataType.simpleString())
        out.append((f.name, i + 1, kind))
    return out


def infer_column_types(df: DataFrame, tab: str) -> DataFrame:
    """(tab, column_name, position, inferred_type) decided from every row of the tab.

    Integer columns are ``bigint`` and floating ones ``double``.  A text
    column is ``bigint`` when every non-empty cell, trimmed, is a whole number
    within 64 bits, ``double`` when every such cell is a plain decimal, and
    ``string`` otherwise or when it has no non-empty cell.  One aggregate over
    the tab counts all columns at once; the per-column decisions are then
    unpacked into rows, still inside Spark.
    """
    decisions = [
        F.struct(F.lit(name).alias("column_name"), F.lit(pos).alias("position"), kind.alias("inferred_type"))
        for name, pos, kind in _decisions(df)
    ]
    return _type_counts(df).select(F.inline(F.array(*decisions))).select(
        F.lit(tab).alias("tab"), "column_name", "position", "inferred_type"
    )


def decide_column_types(df: DataFrame) -> tuple[int, dict[str, str]]:
    """The tab's row count and each column's type, from one aggregate pass.

    The result is one small row (three counters per column), read on the driver
    because the column types shape the plan of the write that follows.
    """
    decisions = _decisions(df)
    row = _type_counts(df).select(
        "__rows", *[kind.alias(f"t{pos}") for _, pos, kind in decisions]
    ).first()
    return int(row["__rows"]), {name: row[f"t{pos}"] for name, pos, _ in decisions}


def apply_column_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to the decided types (trimmed first); other columns are kept."""
    out = []
    for f in df.schema.fields:
        target = types.get(f.name, "string")
        col = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType) and target in ("bigint", "double"):
            out.append(F.trim(col).cast(target).alias(f.name))
        else:
            out.append(col)
    return df.select(*out)
