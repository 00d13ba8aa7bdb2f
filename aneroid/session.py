"""Spark session setup, and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this, even a tiny cached batch keeps all its shuffle partitions and writes a file for each.
_CACHED_PLAN_PARTITIONING_SETTING = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query has its own session. Without these, each would recompile the same generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "aneroid",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on the default settings."""
    builder = SparkSession.builder.appName(name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and add it to the executors' Python path, once per application.

    If the package was itself imported from an archive, it is assumed to be distributed already.
    """
    package_dir = Path(__file__).parent
    archive_path = (
        Path(SparkFiles.getRootDirectory()) / "shipped" / f"{package_dir.name}-code.zip"
    )
    if archive_path.exists() or not package_dir.is_dir():
        return
    archive_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive_path, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.write(module_path, module_path.relative_to(package_dir.parent))
    spark.sparkContext.addPyFile(str(archive_path))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="aneroid-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}_{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage. The result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block, and unpersist on exit."""
    with setting(rows.sparkSession, _CACHED_PLAN_PARTITIONING_SETTING, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
