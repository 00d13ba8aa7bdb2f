"""File helpers for the session's configured file system: local, HDFS or an object store."""

from __future__ import annotations

import posixpath
from collections.abc import Collection, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from aneroid.session import setting

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark launches a listing job above this many directories. Below it, job overhead outweighs the listing.
LISTING_THRESHOLD = ("spark.sql.sources.parallelPartitionDiscovery.threshold", "4096")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, fetched from the JVM as a single string."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    if not (statuses := fs.globStatus(hadoop_path)):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    path_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    return sorted(path_seq.mkString("\0").split("\0"))


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Use only for paths the caller created earlier in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty."""
    return spark.createDataFrame([], schema).limit(0)


def single_row_df(
    spark: SparkSession, values: Mapping[str, object], schema: StructType
) -> DataFrame:
    """Create a single-row DataFrame that needs no Python workers. Missing values are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist([values], to_arrow_schema(schema)), schema
    )


def partition_pattern(column: str, values: Collection[str | None] | None) -> str:
    """Build a glob pattern for the given partition values, or for all partitions if ``values`` is None."""
    if values is None:
        return f"{column}=*"
    return (
        f"{column}={{{','.join(sorted(value or NULL_PARTITION for value in values))}}}"
    )


def partition_value(folder: str) -> str:
    """Extract the value from the last ``column=value`` segment of a partition path."""
    return folder.rpartition("=")[2]


def read_partitions(
    spark: SparkSession, root: str, chosen: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the ``chosen`` partition directories of the table at ``root``, including partition columns."""
    if not chosen:
        return empty_df(spark, schema)
    with setting(spark, *LISTING_THRESHOLD):
        return spark.read.schema(schema).option("basePath", root).parquet(*chosen)


def write_partitions(
    df: DataFrame, root: str, by: Sequence[str], **options: str
) -> None:
    """Write new partitions to the table at ``root`` using dynamic partition overwrite.

    Spark's committer stages each job separately and moves whole partition directories into place.
    Jobs can therefore write to the same table concurrently, and any visible partition is complete.
    """
    writer = df.write.mode("overwrite").options(
        **options, partitionOverwriteMode="dynamic"
    )
    writer.partitionBy(*by).parquet(root)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single file, or a directory's existing and new files, oldest file first."""
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if is_file(spark, path):
        # The streaming file source requires a directory or glob, so wrap the file name in a glob.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    return reader.load(path)
