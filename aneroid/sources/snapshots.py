"""Versioned full-table snapshots. Each version has its own directory, and readers use the latest."""

from __future__ import annotations

import posixpath
import uuid
from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aneroid.sources import folders

_MARKER = "_PUBLISHED"


class SnapshotTable:
    """Numbered snapshots of a table under ``path``.

    A version is visible only after its commit marker is written, so failed writes are never read.
    Long-running jobs set ``keep`` to retain only the latest ``keep`` versions written by this
    instance. Versions from other runs are never deleted.
    """

    def __init__(self, path: str, schema: StructType, keep: int | None = None) -> None:
        self.path = path
        self.schema = schema
        self._keep = keep
        self._written: deque[str] = deque()

    def versions(self, spark: SparkSession) -> dict[int, str]:
        """Map each published version number to its directory."""
        published_paths = map(
            posixpath.dirname, folders.glob_paths(spark, f"{self.path}/v*_*/{_MARKER}")
        )
        return {
            int(posixpath.basename(path)[1:].partition("_")[0]): path
            for path in published_paths
        }

    def publish(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write ``version`` (default: the next). Existing versions are skipped, so replays are idempotent."""
        spark = df.sparkSession
        published_versions = self.versions(spark)
        if version is None:
            version = max(published_versions, default=-1) + 1
        elif version in published_versions:
            return
        version_path = f"{self.path}/v{version:010d}_{uuid.uuid4().hex[:8]}"
        df.select(*self.schema.names).write.partitionBy(*partition_by).parquet(
            version_path
        )
        folders.make_marker(spark, f"{version_path}/{_MARKER}")
        self._written.append(version_path)
        while self._keep and len(self._written) > self._keep:
            folders.delete_own_path(spark, self._written.popleft())

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the latest version (below ``before``, if given), or an empty DataFrame if there is none."""
        published_versions = self.versions(spark)
        eligible_versions = [
            version
            for version in published_versions
            if before is None or version < before
        ]
        if not eligible_versions:
            return folders.empty_df(spark, self.schema)
        df = spark.read.schema(self.schema).parquet(
            published_versions[max(eligible_versions)]
        )
        return df.select(*self.schema.names)


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Publish ``df`` as the next version of the table at ``path`` and read it back."""
    table = SnapshotTable(path, df.schema)
    table.publish(df, partition_by=partition_by)
    return table.read(df.sparkSession)
