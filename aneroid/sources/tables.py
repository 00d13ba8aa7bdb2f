"""A merge-on-read table with one row per key, backed by three partitioned Parquet tables.

    writes/batch_name=B/                      the rows of one upsert
    compacted_N/obs_date=D/generation=G/      the latest row per key for a date, in N buckets
    markers/generation=G/batch_name=B/        marks B and its writer's earlier batches as compacted

A generation's number is the cumulative count of compacted batches, and only the highest generation
of each date is current. Directories are committed atomically and are immutable, so a failed job
cannot corrupt existing data, and readers can select what to scan from directory names alone.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from aneroid.functions.times import DAY, HOUR, calendar_date, parse_time, period_number
from aneroid.schema import DATE, INT, LONG, TEXT, build_struct
from aneroid.sources import folders
from aneroid.sources.batches import BatchLog, drain, make_batch_name, parse_batch_writer
from aneroid.sources.catalog import TableLayout, create_namespace
from aneroid.sources.dated import distinct_dates, obs_date_in

# Dates (yyyy-MM-dd) or hours since the epoch, as strings, with None for rows without a time.
PartitionValues = Collection[str | None]

# Compaction is due once the backlog reaches this many batches or this many bytes.
COMPACT_AFTER = 30
COMPACT_AFTER_BYTES = 1 << 30


class TablePosition(NamedTuple):
    """A position in a table's history: the latest compaction generation and each writer's last batch."""

    generation: int = -1
    batches: Mapping[str, str] = {}

    def covers(self, batch: str) -> bool:
        """Return whether the named batch is at or before this position."""
        return batch <= self.batches.get(parse_batch_writer(batch), "")

    def after(self, batches: Iterable[str]) -> TablePosition:
        """Return this position advanced to include ``batches``."""
        sorted_batches = sorted([*self.batches.values(), *batches])
        return TablePosition(
            self.generation,
            {parse_batch_writer(batch): batch for batch in sorted_batches},
        )


def _parse_generation(folder: str) -> str:
    return re.findall("/generation=([^/]+)", folder)[-1]


def _parse_generation_number(folder: str) -> int:
    return int(_parse_generation(folder).partition("-")[0])


def _latest_generation_folders(generation_paths: Iterable[str]) -> list[str]:
    return list(
        {posixpath.dirname(path): path for path in sorted(generation_paths)}.values()
    )


@dataclass(frozen=True)
class KeyedTable:
    """A table deduplicated on ``key``, keeping the highest ``version``, then the lowest ``tiebreak``.

    An upsert only adds a directory, so its cost is independent of table size. Upserts are idempotent
    and order-independent. Rows are partitioned by the UTC date or hour of ``time``, which must be
    the same for all rows of a key; ``slots`` refers to these partition values. ``compact`` rewrites
    updated partitions with the latest row per key, and reads shuffle only the partitions updated
    since. Any number of jobs may upsert and compact concurrently.

    If ``tiebreak`` is not in the schema, it is a hidden integer column (default 0) that ``read`` omits.
    A new table has ``buckets`` buckets on its first key column; an existing table keeps its bucket count.
    With a ``name`` of the form ``namespace.table``, the table can also be queried in SQL.
    """

    path: str
    schema: StructType
    key: Sequence[str]
    version: str
    time: str | None = None
    tiebreak: str | None = None
    hourly: bool = False
    buckets: int = 0
    name: str | None = None
    _own_generations: set[str] = field(
        default_factory=set, init=False, compare=False, repr=False
    )
    _rewritten_slots: set[str | None] = field(
        default_factory=set, init=False, compare=False, repr=False
    )
    _catalogued: set[int] = field(
        default_factory=set, init=False, compare=False, repr=False
    )

    @cached_property
    def writes(self) -> BatchLog:
        """The log of upserted batches that have not been deleted."""
        return BatchLog(
            f"{self.path}/writes",
            build_struct(self._data_fields, [self._slot]),
            **self._bloom_filter,
        )

    def ensure_table(self, spark: SparkSession) -> None:
        """Create the directory, namespace and table if missing, preserving existing data.

        In the catalog, ``name`` is a view over the tables ``<name>_compacted`` and ``<name>_writes``.
        Jobs configured with the name keep them up to date; this method syncs changes from other jobs.
        """
        folders.make_folder(spark, self.writes.path)
        if self.name is not None:
            [location] = folders.glob_paths(spark, self.path)
            create_namespace(
                spark, self.name.rpartition(".")[0], f"{location}/_namespace"
            )
            self._writes_layout.declare(spark, f"{self.name}_writes")
            self._layout(spark).declare(spark, f"{self.name}_compacted")
            self._catalogued.clear()
            self._update_catalog(spark, "CREATE OR REPLACE")

    def holds(
        self, spark: SparkSession, batch_id: int, writer: str | None = None
    ) -> bool:
        """Return whether the batch was already upserted. ``writer`` defaults to the running streaming query."""
        batch = make_batch_name(spark, batch_id, writer)
        return folders.exists(
            spark, self.writes.folder(batch)
        ) or self._compacted_through(spark).covers(batch)

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, writer: str | None = None
    ) -> None:
        """Upsert rows. Each fully replaces the existing row for its key unless that row is newer.

        Streaming queries pass ``batch_id`` so that a replayed batch writes no new files.
        """
        spark = df.sparkSession
        if batch_id is not None and self.holds(spark, batch_id, writer):
            drain(df)
        else:
            self.writes.append(
                self._with_slot(df), make_batch_name(spark, batch_id, writer)
            )
            self._update_catalog(spark)

    def load(self, df: DataFrame) -> None:
        """Bulk upsert ``df``, which must have unique keys. An initial load is written as already compacted."""
        spark = df.sparkSession
        if self.writes.batches(spark) or self._generations(spark):
            self.upsert(df)
        else:
            batch = make_batch_name(spark)
            self._add_generation(
                self._with_slot(df).withColumn("batch_name", F.lit(batch)), 0, [batch]
            )

    def read(
        self, spark: SparkSession, slots: PartitionValues | None = None
    ) -> DataFrame:
        """Read current rows, optionally only the partitions in ``slots``. Lists directories but runs no job."""
        df = self._current(spark, slots)
        return (df if slots is None else df.where(self._is_in(slots))).select(
            *self.schema.names
        )

    def read_between(
        self, spark: SparkSession, first: str | None, last: str | None
    ) -> DataFrame:
        """Read current rows, with ``obs_date``, in an inclusive date range. None means unbounded."""
        if not (first or last):
            return self._current(spark).drop("batch_name")
        first, last = first or "0001-01-01", last or "9999-12-31"
        compacted_dates = map(
            folders.partition_value,
            folders.glob_paths(spark, f"{self.path}/compacted_*/obs_date=*"),
        )
        df = self._current(
            spark, [day for day in compacted_dates if first <= day <= last]
        ).drop("batch_name")
        return df.where(
            F.col("obs_date").between(F.lit(first).cast(DATE), F.lit(last).cast(DATE))
        )

    def read_near(
        self, df: DataFrame, time: str, back: int = 0, ahead: int = 0
    ) -> DataFrame:
        """Read the partitions from ``back`` seconds before to ``ahead`` seconds after each ``time`` in ``df``."""
        partition_seconds = HOUR if self.hourly else DAY
        first, last = (
            F.floor((F.unix_seconds(time) + offset) / partition_seconds)
            for offset in (-back, ahead)
        )
        periods_df = df.select(F.explode(F.sequence(first, last)).alias("number"))
        partition_col = (
            periods_df.number
            if self.hourly
            else F.date_from_unix_date(periods_df.number.cast("int"))
        )
        return self.read(df.sparkSession, distinct_dates(periods_df, partition_col))

    def slots_in(self, df: DataFrame) -> PartitionValues:
        """Collect the distinct partition values for ``df``. Result size is bounded by its time range."""
        return distinct_dates(self._with_slot(df), F.col(self._slot.name))

    def changes(
        self, spark: SparkSession, since: TablePosition | None
    ) -> tuple[DataFrame, TablePosition]:
        """Return the latest row per key among those upserted after ``since``, and the new position.

        If ``since`` is None, return the whole table. Compacted rows retain their batch name, so
        compaction never causes a lagging reader to see a change twice or miss one.
        """
        backlog, compacted_position = self._state(spark)
        if since is None:
            df = self._merge(
                spark, backlog, _latest_generation_folders(self._generations(spark))
            )
            return df.select(*self.schema.names), compacted_position.after(backlog)
        df = self.writes.scan(
            spark, [batch for batch in backlog if not since.covers(batch)]
        )
        unread_batch_filters = [
            (F.col("batch_name") > since.batches.get(writer, f"{writer}-"))
            & (F.col("batch_name") <= last_batch)
            for writer, last_batch in compacted_position.batches.items()
            if not since.covers(last_batch)
        ]
        if unread_batch_filters:
            newer_generations = [
                path
                for path in _latest_generation_folders(self._generations(spark))
                if _parse_generation_number(path) > since.generation
            ]
            df = df.unionByName(
                self._scan(spark, newer_generations).where(
                    reduce(or_, unread_batch_filters)
                )
            )
        return self._winners(df).select(*self.schema.names), compacted_position.after(
            backlog
        )

    def backlog(self, spark: SparkSession) -> list[str]:
        """List the batches pending compaction, including those written by other runs."""
        return self._state(spark)[0]

    def compact(self, spark: SparkSession) -> None:
        """Compact, in place, the partitions updated since the last compaction.

        Batches remain pending until the markers are written, so readers merge them again if
        compaction is interrupted. Superseded directories are retained until ``drop_replaced``.
        """
        backlog, compacted_position = self._state(spark)
        if not backlog:
            return
        pending_df = self.writes.scan(spark, backlog)
        affected_partitions = distinct_dates(pending_df, F.col(self._slot.name))
        base_generations = _latest_generation_folders(
            self._generations(spark, affected_partitions)
        )
        self._rewritten_slots.update(affected_partitions)
        generation_number = max(compacted_position.generation, 0) + len(backlog)
        self._add_generation(
            self._winners(pending_df.unionByName(self._scan(spark, base_generations))),
            generation_number,
            backlog,
        )

    def compact_if_due(self, spark: SparkSession, batches: int | None = None) -> None:
        """Compact if the backlog has reached the batch count (``batches``) or size threshold.

        First deletes the directories superseded by this instance's previous compaction. The time
        between compactions serves as a grace period for in-flight readers.
        """
        backlog = self.backlog(spark)
        if (
            len(backlog) >= (batches or COMPACT_AFTER)
            or self.writes.size(spark, backlog) >= COMPACT_AFTER_BYTES
        ):
            self.drop_replaced(spark)
            self.compact(spark)

    def replaced_folders(self, spark: SparkSession) -> list[str]:
        """List superseded directories, which new readers ignore and which can be deleted."""
        return [
            *map(self.writes.folder, self._replaced_batches(spark)),
            *self._replaced_generations(spark),
        ]

    def drop_replaced(self, spark: SparkSession) -> None:
        """Delete superseded directories written by this instance, never those from other runs."""
        self.writes.drop_own(spark, self._replaced_batches(spark))
        for path in self._replaced_generations(spark, self._rewritten_slots):
            if (generation := _parse_generation(path)) in self._own_generations:
                folders.delete_own_path(spark, path)
                if not folders.exists(
                    spark, f"{self.path}/markers/generation={generation}/*"
                ):
                    folders.delete_own_path(
                        spark, f"{self.path}/markers/generation={generation}"
                    )
        self._rewritten_slots.clear()

    @property
    def _slot(self) -> StructField:
        return (
            StructField("obs_hour", LONG)
            if self.hourly
            else StructField("obs_date", DATE)
        )

    @property
    def _data_fields(self) -> list[StructField]:
        data_fields = [
            column for column in self.schema if column.name != self._slot.name
        ]
        has_hidden_tiebreak = self.tiebreak not in (None, *self.schema.names)
        return (
            [*data_fields, StructField(self.tiebreak, INT)]
            if has_hidden_tiebreak
            else data_fields
        )

    @property
    def _bloom_filter(self) -> dict[str, str]:
        """Bloom filter write options. Parquet omits the filter for fully dictionary-encoded columns."""
        if not self.buckets:
            return {}
        return {
            f"parquet.bloom.filter.enabled#{self.key[0]}": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }

    @property
    def _writes_layout(self) -> TableLayout:
        return TableLayout(
            self.writes.path,
            build_struct(self.writes.schema, batch_name=TEXT),
            ["batch_name"],
        )

    def _layout(self, spark: SparkSession) -> TableLayout:
        [path] = folders.glob_paths(spark, f"{self.path}/compacted_*") or [
            f"{self.path}/compacted_{self.buckets}"
        ]
        schema = build_struct(
            build_struct(self._data_fields, batch_name=TEXT),
            [self._slot],
            generation=TEXT,
        )
        num_buckets = int(path.rpartition("_")[2])
        return TableLayout(
            path,
            schema,
            [self._slot.name, "generation"],
            self.key,
            num_buckets,
            self._bloom_filter,
        )

    def _with_slot(self, df: DataFrame) -> DataFrame:
        if self.tiebreak not in (None, *df.columns):
            df = df.withColumn(self.tiebreak, F.lit(0))
        if self.time is None:
            return df.withColumn(self._slot.name, F.lit(None).cast(self._slot.dataType))
        if (time_type := self.schema[self.time].dataType) == DATE:
            return df.withColumn(self._slot.name, F.col(self.time))
        event_time = parse_time(self.time) if time_type == TEXT else self.time
        return df.withColumn(
            self._slot.name,
            (
                period_number(event_time, HOUR)
                if self.hourly
                else calendar_date(event_time)
            ),
        )

    def _is_in(self, slots: PartitionValues) -> Column:
        if not self.hourly:
            return obs_date_in(slots)
        predicate = F.expr(
            f"obs_hour IN ({', '.join(sorted(filter(None, slots))) or 'NULL'})"
        )
        return (predicate | F.col("obs_hour").isNull()) if None in slots else predicate

    def _markers(self, spark: SparkSession) -> list[str]:
        return folders.glob_paths(
            spark, f"{self.path}/markers/generation=*/batch_name=*"
        )

    def _compacted_through(self, spark: SparkSession) -> TablePosition:
        markers = self._markers(spark)
        return TablePosition(
            max(map(_parse_generation_number, markers), default=-1)
        ).after(map(folders.partition_value, markers))

    def _state(self, spark: SparkSession) -> tuple[list[str], TablePosition]:
        """Return the pending batches and the compacted position.

        Readers must list writes, then markers, then generations to avoid missing rows moved by a
        concurrent compaction.
        """
        batches = self.writes.batches(spark)
        compacted_position = self._compacted_through(spark)
        return [
            batch for batch in batches if not compacted_position.covers(batch)
        ], compacted_position

    def _generations(
        self, spark: SparkSession, slots: PartitionValues | None = None
    ) -> list[str]:
        partition_glob = folders.partition_pattern(self._slot.name, slots)
        return folders.glob_paths(
            spark, f"{self.path}/compacted_*/{partition_glob}/generation=*"
        )

    def _replaced_batches(self, spark: SparkSession) -> list[str]:
        return list(
            filter(self._compacted_through(spark).covers, self.writes.batches(spark))
        )

    def _replaced_generations(
        self, spark: SparkSession, slots: PartitionValues | None = None
    ) -> list[str]:
        """List superseded generation and marker directories."""
        markers = self._markers(spark)
        generations = self._generations(spark, slots)
        latest_marker_by_writer = {
            parse_batch_writer(folders.partition_value(path)): path for path in markers
        }
        current_paths = {
            *_latest_generation_folders(generations),
            *latest_marker_by_writer.values(),
        }
        return [path for path in (*generations, *markers) if path not in current_paths]

    def _scan(self, spark: SparkSession, generations: Sequence[str]) -> DataFrame:
        layout = self._layout(spark)
        return folders.read_partitions(
            spark, layout.path, generations, layout.schema
        ).drop("generation")

    def _current(
        self, spark: SparkSession, slots: PartitionValues | None = None
    ) -> DataFrame:
        return self._merge(
            spark,
            self.backlog(spark),
            _latest_generation_folders(self._generations(spark, slots)),
        )

    def _merge(
        self, spark: SparkSession, backlog: Sequence[str], generations: Sequence[str]
    ) -> DataFrame:
        if not backlog:
            return self._scan(spark, generations)
        pending_df = self.writes.scan(spark, backlog)
        if not generations:
            return self._winners(pending_df)
        merge_sql = self._merge_sql("{compacted}", "{written}")
        return spark.sql(
            merge_sql, compacted=self._scan(spark, generations), written=pending_df
        )

    def _merge_sql(self, compacted: str, written: str) -> str:
        """Build the merge-on-read query. Partitions with pending writes are resolved at runtime to prune both scans."""
        columns = ", ".join(self.writes.schema.names)
        partition_expr = f"nvl(string({self._slot.name}), '')"
        has_pending_writes = f"array_contains((SELECT collect_set({partition_expr}) FROM {written}), {partition_expr})"
        versions_sql = f"SELECT {columns} FROM {compacted} WHERE {has_pending_writes} UNION ALL SELECT {columns} FROM {written}"
        return f"""
            SELECT {columns} FROM {compacted} WHERE NOT {has_pending_writes}
            UNION ALL
            SELECT {columns} FROM (SELECT *, {self._rank} AS _rank FROM ({versions_sql})) WHERE _rank = 1"""

    @property
    def _rank(self) -> str:
        """SQL that ranks each key's rows. The window includes the partition column to allow filter pushdown."""
        partition_by = ", ".join(dict.fromkeys([self._slot.name, *self.key]))
        order_by = ", ".join(
            filter(None, [f"{self.version} DESC NULLS LAST", self.tiebreak])
        )
        return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"

    def _winners(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_rank", F.expr(self._rank)).where("_rank = 1").drop("_rank")
        )

    def _add_generation(
        self, df: DataFrame, generation_number: int, batches: Sequence[str]
    ) -> None:
        spark = df.sparkSession
        generation = f"{generation_number:012d}-{uuid.uuid4().hex[:12]}"
        self._own_generations.add(generation)
        self._layout(spark).write(df.withColumn("generation", F.lit(generation)))
        markers_df = spark.range(0, 1, numPartitions=1).select(
            F.current_timestamp().alias("compacted_at"),
            F.explode(
                F.lit(list(TablePosition().after(batches).batches.values()))
            ).alias("batch_name"),
            F.lit(generation).alias("generation"),
        )
        folders.write_partitions(
            markers_df, f"{self.path}/markers", ["generation", "batch_name"]
        )
        self._update_catalog(spark)

    def _update_catalog(self, spark: SparkSession, verb: str = "ALTER") -> None:
        """Sync the catalog's partitions and view. Date partitions are relisted only after a compaction."""
        if self.name is None:
            return
        (backlog, position), compacted_table, writes_table = (
            self._state(spark),
            f"{self.name}_compacted",
            f"{self.name}_writes",
        )
        if position.generation not in self._catalogued:
            self._layout(spark).show_only(
                spark,
                compacted_table,
                _latest_generation_folders(self._generations(spark)),
            )
            self._catalogued.add(position.generation)
        self._writes_layout.show_only(
            spark, writes_table, map(self.writes.folder, backlog)
        )
        compacted_sql = (
            f"SELECT {', '.join(self.writes.schema.names)} FROM {compacted_table}"
        )
        spark.sql(
            f"{verb} VIEW {self.name} AS {self._merge_sql(compacted_table, writes_table) if backlog else compacted_sql}"
        )
