"""A log of immutable batches, stored as delivered in one partition directory per batch."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aneroid.schema import TEXT, build_struct
from aneroid.sources import folders

# Local property holding the current batch's streaming query ID. The ID is saved in the query's checkpoint.
_QUERY_ID = "sql.streaming.queryId"


def make_batch_name(
    spark: SparkSession, batch_id: int | None = None, writer_id: str | None = None
) -> str:
    """Return ``<writer_id>-<batch_id>``, zero-padded so that a writer's batches sort by batch ID.

    With a ``batch_id``, the writer defaults to the current streaming query, so a replayed batch
    gets the same name. If no writer is given or found, a random UUID makes the name unique.
    """
    if batch_id is not None:
        writer_id = writer_id or spark.sparkContext.getLocalProperty(_QUERY_ID)
    return f"{writer_id or uuid.uuid4().hex}-{batch_id or 0:012d}"


def parse_batch_writer(batch_name: str) -> str:
    """Extract the writer ID from a batch name."""
    return batch_name.rpartition("-")[0]


def drain(batch_df: DataFrame) -> None:
    """Write an unused batch to the noop sink, as a stream saves state and metrics only when it is evaluated."""
    batch_df.write.format("noop").mode("append").save()


class BatchLog:
    """A table partitioned by ``batch_name``. Batches are written atomically and are immutable."""

    def __init__(self, path: str, schema: StructType, **options: str) -> None:
        self.path = path
        self.schema = schema
        self._options = options
        self._own: set[str] = set()
        self._sizes: dict[str, int] = {}

    def folder(self, batch_name: str) -> str:
        """Return the batch's partition directory."""
        return f"{self.path}/batch_name={batch_name}"

    def batches(self, spark: SparkSession) -> list[str]:
        """List the names of the stored batches."""
        return [
            folders.partition_value(path)
            for path in folders.glob_paths(spark, self.folder("*"))
        ]

    def size(self, spark: SparkSession, batch_names: Collection[str]) -> int:
        """Return the total size of the given batches in bytes, reusing sizes cached by the previous call."""
        self._sizes = {
            name: self._sizes.get(name) or folders.size(spark, self.folder(name))
            for name in batch_names
        }
        return sum(self._sizes.values())

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Write ``df`` as one batch, unless that batch already exists. Empty input creates no directory."""
        batch_name = batch_name or make_batch_name(df.sparkSession)
        if not folders.exists(df.sparkSession, self.folder(batch_name)):
            cast_exprs = [
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) `{f.name}`"
                for f in self.schema
            ]
            batch_df = df.selectExpr(*cast_exprs).withColumn(
                "batch_name", F.lit(batch_name)
            )
            folders.write_partitions(
                batch_df, self.path, ["batch_name"], **self._options
            )
            self._own.add(batch_name)

    def scan(
        self, spark: SparkSession, batch_names: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given batches (all by default), including the ``batch_name`` column."""
        batch_paths = list(
            map(
                self.folder, self.batches(spark) if batch_names is None else batch_names
            )
        )
        return folders.read_partitions(
            spark, self.path, batch_paths, build_struct(self.schema, batch_name=TEXT)
        )

    def follow(self, spark: SparkSession) -> DataFrame:
        """Stream existing and future batches. Do not delete a batch before the stream has read it."""
        folders.make_folder(spark, self.path)
        options = {"recursiveFileLookup": "true", "ignoreMissingFiles": "true"}
        return (
            spark.readStream.schema(self.schema).options(**options).parquet(self.path)
        )

    def drop_own(
        self, spark: SparkSession, batch_names: Collection[str] | None = None
    ) -> None:
        """Delete the batches written by this instance, restricted to ``batch_names`` if given."""
        for batch_name in (
            set(self._own)
            if batch_names is None
            else self._own.intersection(batch_names)
        ):
            folders.delete_own_path(spark, self.folder(batch_name))
            self._own.remove(batch_name)
