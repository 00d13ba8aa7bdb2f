"""Register partitioned Parquet directories as external tables in the Spark catalog.

The catalog does not manage an external table's files: dropping the table or a partition deletes no data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aneroid.session import setting
from aneroid.sources import folders

# Per-file overhead makes many small files slow to write for their size, so spread them over more tasks.
_MIN_PARTITION_SIZE = ("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(partition: str) -> str:
    column_values = (segment.split("=") for segment in partition.split("/"))
    assignments = (
        f"{name} = {'NULL' if value == folders.NULL_PARTITION else _quote_sql_string(value)}"
        for name, value in column_values
    )
    return f"PARTITION ({', '.join(assignments)})"


def create_namespace(spark: SparkSession, name: str, folder: str) -> None:
    """Create the namespace if it does not exist. Keep ``folder`` empty: dropping the namespace deletes it."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(folder)}"
    )


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning, sort order and bucketing. The first ``sorted_by`` column is the bucket key."""

    path: str
    schema: StructType
    partitioned_by: Sequence[str]
    sorted_by: Sequence[str] = ()
    buckets: int = 0
    options: Mapping[str, str] = field(default_factory=dict)

    def declare(self, spark: SparkSession, table_name: str) -> None:
        """Create the external table if it does not exist, without registering any partitions."""
        folders.make_folder(spark, self.path)
        [location] = folders.glob_paths(spark, self.path)
        options = {**self.options, "partitionOverwriteMode": "dynamic"}
        clauses = [
            f"OPTIONS ({', '.join(f'{_quote_sql_string(key)} {_quote_sql_string(value)}' for key, value in options.items())})",
            f"PARTITIONED BY ({', '.join(self.partitioned_by)})",
            f"LOCATION {_quote_sql_string(location)}",
        ]
        if self.buckets:
            sort_columns = ", ".join(self.sorted_by)
            clauses.append(
                f"CLUSTERED BY ({self.sorted_by[0]}) SORTED BY ({sort_columns}) INTO {self.buckets} BUCKETS"
            )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self.schema.toDDL()}) USING parquet {' '.join(clauses)}"
        )
        table_metadata = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE EXTENDED {table_name}").collect()
        }
        if folders.glob_paths(spark, table_metadata["Location"]) != [location]:
            raise ValueError(f"{table_name} already names a table in another folder")

    def show_only(
        self, spark: SparkSession, table_name: str, partition_paths: Iterable[str]
    ) -> None:
        """Sync the table's catalog partitions to ``partition_paths``, so that SQL queries scan only those."""
        target_partitions = {
            "/".join(path.split("/")[-len(self.partitioned_by) :])
            for path in partition_paths
        }
        registered_partitions = {
            row.partition
            for row in spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        }
        if missing := sorted(target_partitions - registered_partitions):
            spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(map(_partition_clause, missing))}"
            )
        if stale := sorted(registered_partitions - target_partitions):
            spark.sql(
                f"ALTER TABLE {table_name} DROP IF EXISTS {', '.join(map(_partition_clause, stale))}"
            )

    def write(self, df: DataFrame) -> None:
        """Write new partitions with one file per partition and bucket, or several if the data is large."""
        spark = df.sparkSession
        bucket_id = (
            F.pmod(F.hash(self.sorted_by[0]), F.lit(self.buckets))
            if self.buckets
            else F.lit(0)
        )
        rebalanced_df = df.withColumn("_bucket", bucket_id).hint(
            "rebalance", *self.partitioned_by, "_bucket"
        )
        rebalanced_df = rebalanced_df.select(
            *[F.col(f.name).cast(f.dataType) for f in self.schema]
        )
        with setting(spark, "spark.sql.adaptive.enabled", "true"), setting(
            spark, *_MIN_PARTITION_SIZE
        ):
            if self.buckets:
                self._write_buckets(rebalanced_df)
            else:
                sorted_df = rebalanced_df.sortWithinPartitions(
                    *self.partitioned_by, *self.sorted_by
                )
                folders.write_partitions(
                    sorted_df, self.path, self.partitioned_by, **self.options
                )

    def _write_buckets(self, df: DataFrame) -> None:
        """Write through a temporary external table, as Spark supports bucketed writes only to catalog tables."""
        spark = df.sparkSession
        temp_table_name = f"aneroid_writing_{uuid.uuid4().hex}"
        self.declare(spark, temp_table_name)
        try:
            df.write.insertInto(temp_table_name, overwrite=True)
        finally:
            spark.sql(f"DROP TABLE {temp_table_name}")
