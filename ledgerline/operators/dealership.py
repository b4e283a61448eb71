"""Vehicle-sales reports over the dealership database tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dealership_monthly_revenue(vehicle_sales: DataFrame, dealerships: DataFrame) -> DataFrame:
    """Sales count and exact amount paid per dealership id and month of the sale.

    Sales are aggregated first (map-side combined, so a dealership holding a
    large share of sales is no hot spot); names are joined onto the small
    aggregate.  A null dealership id is its own group with a null name.
    """
    monthly = vehicle_sales.groupBy(
        "id_concessionarias", F.trunc(F.col("data_venda").cast("date"), "month").alias("mes")
    ).agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("valor_pago"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("valor"),
    )
    names = dealerships.groupBy("id_concessionarias").agg(F.min("concessionaria").alias("concessionaria"))
    return monthly.join(names, "id_concessionarias", "left").select(
        "id_concessionarias", "concessionaria", "mes", "sales", "valor"
    )


def joined_vehicle_sales(vehicle_sales: DataFrame, vehicles: DataFrame, dealerships: DataFrame) -> DataFrame:
    """Every vehicle sale once, with the columns of its vehicle and dealership; null where the id is null or unknown.

    Ids are unique in both lookup tables.  Their columns that share a name with one of the sale's get
    the table's name in front.
    """
    rows = vehicle_sales
    for name, lookup, key in (("veiculo", vehicles, "id_veiculos"), ("concessionaria", dealerships, "id_concessionarias")):
        renamed = {c: f"{name}_{c}" for c in lookup.columns if c != key and c in rows.columns}
        rows = rows.join(lookup.withColumnsRenamed(renamed), key, "left")
    return rows.select(*vehicle_sales.columns, *[c for c in rows.columns if c not in vehicle_sales.columns])


def paid_against_list(joined: DataFrame) -> DataFrame:
    """Per vehicle and dealership: sales, the exact amount paid, and the list price of the sales whose amount is known.

    A null id is a group of its own.  ``list_value`` is null where the list price is.
    """
    money = "decimal(22,2)"
    return joined.groupBy("id_veiculos", "id_concessionarias").agg(
        F.max("nome").alias("nome"),
        F.max("concessionaria").alias("concessionaria"),
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("valor_pago"), F.lit(0)).cast(money).alias("paid"),
        (F.max("valor") * F.count("valor_pago")).cast(money).alias("list_value"),
    )
