"""Customer ids that are probably one person: shared name and state, linked transitively.

Every id is linked to the smallest id of each (name key, state key) pair it is
stored under, and the connected components of those links are the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import name_key, state_key
from ledgerline.operators.components import connected_components


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """(clienteid, group_id, group_size): group_id is the smallest id of the component."""
    keyed = customers.where(F.col("ClienteID").isNotNull()).select(
        F.col("ClienteID").alias("id"), name_key("Cliente").alias("nk"), state_key("Estado").alias("sk")
    )
    named = keyed.where(F.col("nk").isNotNull() & F.col("sk").isNotNull()).distinct()
    smallest = named.groupBy("nk", "sk").agg(F.min("id").alias("b"))
    links = named.join(smallest, ["nk", "sk"]).select(F.col("id").alias("a"), "b")
    components = connected_components(links).withColumnRenamed("node", "id")
    labels = keyed.select("id").distinct().join(components, "id", "left").select(
        "id", F.coalesce("component", "id").alias("group_id")
    )
    sizes = labels.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "group_id").select(F.col("id").alias("clienteid"), "group_id", "group_size")
