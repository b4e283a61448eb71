"""The serving table the indicator row is appended to: over JDBC, or as a Spark catalog table.

Both kinds create the table on first use with six columns (names up to 255
characters, month label up to 20, three double-precision amounts, no key) and
append one commit per call, so a rerun adds a second identical row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sinks.jdbc import append_rows, create_table_if_absent, validate_table_name

# Column types of the serving table; amounts stay double precision.
SERVING_DDL = (
    "produto_mais_vendido VARCHAR(255), qtd_vendida DOUBLE, cliente_mais_comprou VARCHAR(255), "
    "valor_total_comprado DOUBLE, periodo_maior_venda VARCHAR(20), valor_periodo DOUBLE"
)
SERVING_TEXT_TYPES = (
    "produto_mais_vendido VARCHAR(255), cliente_mais_comprou VARCHAR(255), periodo_maior_venda VARCHAR(20)"
)


@dataclass
class JdbcServingTable:
    """A table in an external database, reached over JDBC."""

    url: str
    table: str = "indicadores_vendas"
    properties: dict[str, str] = field(default_factory=dict)

    def ensure(self, rows: DataFrame) -> None:
        create_table_if_absent(rows, self.url, self.table, SERVING_TEXT_TYPES, self.properties)

    def append(self, rows: DataFrame) -> None:
        append_rows(rows, self.url, self.table, self.properties)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.option("preferTimestampNTZ", "true").jdbc(self.url, self.table, properties=self.properties)


@dataclass
class CatalogServingTable:
    """A Parquet table in the Spark catalog, stored at ``location``.

    Spark enforces the VARCHAR lengths on insert; each append is one write job
    and commits as a whole.
    """

    name: str
    location: str

    def __post_init__(self) -> None:
        validate_table_name(self.name)
        if "'" in self.location:
            raise ValueError(f"unsupported character in location {self.location!r}")

    def ensure(self, rows: DataFrame) -> None:
        rows.sparkSession.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({SERVING_DDL}) USING parquet LOCATION '{self.location}'"
        )

    def append(self, rows: DataFrame) -> None:
        columns = rows.sparkSession.table(self.name).columns
        rows.select(*columns).coalesce(1).write.insertInto(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)


def publish(rows: DataFrame, serving: JdbcServingTable | CatalogServingTable) -> None:
    """Create the serving table if it is missing, then append ``rows`` to it."""
    serving.ensure(rows)
    serving.append(rows)
