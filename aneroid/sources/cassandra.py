"""The observation table in Cassandra, accessed through the Spark Cassandra connector's catalog.

The session needs the connector, and ``spark.sql.catalog.<catalog>`` set to its ``CassandraCatalog``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aneroid.schema import FLAT_COLUMNS, OBSERVATION_SCHEMA, STATION_KEY


@dataclass(frozen=True)
class CassandraTable:
    """A Cassandra table with the 30 flat columns. ``name`` has the form ``catalog.keyspace.table``.

    All key columns form the partition key, so a high-volume station's rows are distributed across nodes.
    """

    name: str
    key: Sequence[str] = STATION_KEY
    replication_factor: int = 1

    @property
    def definitions(self) -> list[str]:
        """The DDL statements that create the keyspace and the table if they do not exist."""
        keyspace, _, _ = self.name.rpartition(".")
        return [
            f"CREATE DATABASE IF NOT EXISTS {keyspace} WITH DBPROPERTIES "
            f"(class = 'SimpleStrategy', replication_factor = '{self.replication_factor}')",
            f"CREATE TABLE IF NOT EXISTS {self.name} ({OBSERVATION_SCHEMA.toDDL()}) "
            f"USING cassandra PARTITIONED BY ({', '.join(self.key)})",
        ]

    def ensure_table(self, spark: SparkSession) -> None:
        """Create the keyspace and the table if they do not exist. Existing rows are preserved."""
        for statement in self.definitions:
            spark.sql(statement)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert the rows with ``seq`` as their write timestamp, so the highest ``seq`` wins.

        Replaying a batch is idempotent, so ``batch_id`` is unused.
        These timestamps are not wall-clock times: a manual update must specify a higher one.
        """
        df.select(*FLAT_COLUMNS, "seq").writeTo(self.name).option(
            "writetime", "seq"
        ).append()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table's current rows."""
        return spark.table(self.name).select(*FLAT_COLUMNS)
