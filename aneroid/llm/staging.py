"""Staging tables in shared storage, which let a job recover from executor loss."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from aneroid.session import new_scratch_path, setting, ship_package
from aneroid.sources.folders import delete_own_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Just under 2 MiB, so the last row of a batch rarely forces its buffers to double in size.
BATCH_BYTES = 2_000_000


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches sent to Python to about ``BATCH_BYTES``. Larger rows are not split.

    Each task buffers its batches off-heap. With Spark's default of 10,000 rows per batch, a series of
    short tasks over text can use hundreds of megabytes of off-heap memory.
    """
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


class Workspace:
    """A new scratch directory for the intermediate tables of a single operator run."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        ship_package(spark)
        self._spark = spark
        self._root = new_scratch_path(spark, label)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet table and read it back, cleaning up upstream shuffle files."""
        path = f"{self._root}/{name}"
        with setting(self._spark, _SHUFFLE_CLEANUP_CONF, "true"):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def discard(self, *names: str) -> None:
        """Delete staging tables that are no longer needed downstream."""
        for name in names:
            delete_own_path(self._spark, f"{self._root}/{name}")
