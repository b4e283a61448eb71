"""Winners and top-k lists over the grouped sums.

Ties go to the smallest key: names compare in Unicode code-point order (the
byte order Spark uses for strings) and month labels sort by time.  A top-k
is a ``TakeOrderedAndProject``: every task keeps its own k best rows and
only those reach the final merge, so no full sort is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_one(df: DataFrame, key: str, value: str, key_alias: str) -> DataFrame:
    """The row with the largest value, smallest key on ties; no rows for empty input."""
    return df.orderBy(F.desc(value), F.asc(key)).limit(1).select(F.col(key).alias(key_alias), value)


def top_k(df: DataFrame, key: str, value: str, k: int = 10) -> DataFrame:
    """The k largest values ranked 1..k, smallest key first on ties."""
    best = df.orderBy(F.desc(value), F.asc(key)).limit(k)
    # The window sees at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc(value), F.asc(key)))
    return best.select(rank.cast("int").alias("rank"), key, value)


def top_product(quantities: DataFrame) -> DataFrame:
    return top_one(quantities, "produto", "qtd_vendida", "produto_mais_vendido")


def top_customer(revenues: DataFrame) -> DataFrame:
    return top_one(revenues, "cliente", "valor_total_comprado", "cliente_mais_comprou")


def top_month(months: DataFrame) -> DataFrame:
    return top_one(months, "periodo", "valor_periodo", "periodo_maior_venda")
