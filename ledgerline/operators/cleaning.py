"""Silver rules: one cleaning function per tab, picked by exact tab name.

Each rule lower-cases the column names and types the columns it knows;
extra columns pass through.  No rule deduplicates: repeated rows and repeated
ids are data the reports must see.  All rules are narrow transformations
(projection and filter), so a cleaned tab is a single scan stage with no
shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerline.functions.dates import to_timestamp_or_null
from ledgerline.functions.numeric import to_double_strict, to_numeric_or_null
from ledgerline.functions.text import capitalize, upper_case
from ledgerline.operators.columns import drop_missing_required, normalize_column_names

log = logging.getLogger(__name__)

SALE_ITEM_MEASURES = ("quantidade", "valorunitario", "valortotal", "desconto", "totalcomdesconto")


def clean_customers(df: DataFrame) -> DataFrame:
    """Upper-case gender, capitalized tier, rows without id or name dropped."""
    df = normalize_column_names(df)
    df = df.withColumns({"sexo": upper_case("sexo"), "status": capitalize("status")})
    return drop_missing_required(df, ["clienteid", "cliente"])


def clean_products(df: DataFrame) -> DataFrame:
    """Strictly numeric price: a price that is not a plain decimal fails the job."""
    df = normalize_column_names(df)
    return df.withColumn("preco", to_double_strict("preco", "preco"))


def clean_sales(df: DataFrame) -> DataFrame:
    """Sale date read by the accepted layouts (else null), total read strictly."""
    df = normalize_column_names(df)
    return df.withColumns(
        {"data": to_timestamp_or_null("data"), "total": to_double_strict("total", "total")}
    )


def clean_sale_items(df: DataFrame) -> DataFrame:
    """Five measures read as numbers, unreadable values set to null; never fails."""
    df = normalize_column_names(df)
    return df.withColumns({m: to_numeric_or_null(m) for m in SALE_ITEM_MEASURES})


SILVER_RULES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "Clientes": clean_customers,
    "Produtos": clean_products,
    "Vendas": clean_sales,
    "ItensVendas": clean_sale_items,
}


def clean_table(
    df: DataFrame,
    tab: str,
    rules: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> DataFrame:
    """Apply the rule registered for the exact tab name; otherwise pass through with a warning."""
    rule = (rules if rules is not None else SILVER_RULES).get(tab)
    if rule is None:
        log.warning("no cleaning rule for tab %r; passing it through unchanged", tab)
        return df
    return rule(df)
