"""Emit the final version of each reading once, after its correction window closes.

A *round* is a micro-batch that contains writes. Its *cutoff* is the maximum event time so far across
all stations, minus the horizon. This is Spark's watermark: a reading stays pending in the state
store, where a higher ``seq`` replaces it, until the cutoff reaches its event time. It is then emitted
and evicted, so state stays bounded however long the stream runs. A write at or before an earlier
round's cutoff is late, even if its key is new, and is quarantined.

A single far-future timestamp would advance the cutoff for all stations. With ``max_lead``, a write
dated more than that many seconds after its round's start is also quarantined and does not advance it.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.functions.times import DAY, HOUR, add_seconds
from aneroid.operators.ingest import filter_storable
from aneroid.operators.readings import valid_readings
from aneroid.schema import (
    INT,
    LONG,
    OBSERVATION_SCHEMA,
    STATION_KEY,
    TIMESTAMP,
    build_struct,
)
from aneroid.session import cached
from aneroid.sources.folders import empty_df, single_row_df
from aneroid.sources.tables import KeyedTable
from aneroid.streaming.arrivals import exceeds_max_lead
from aneroid.streaming.runner import Job, for_each_batch

logger = logging.getLogger(__name__)

HORIZON = 2 * HOUR

# The watermark starts at the Unix epoch, so event times are shifted to put even year 1 after it.
_EVENT_TIME_OFFSET = 1970 * 366 * DAY
_MICROS_PER_SECOND = 1_000_000
_WRITE_SCHEMA = build_struct(
    build_struct(seq=LONG, round_no=INT, observed_at=TIMESTAMP), OBSERVATION_SCHEMA
)
_ROUND_SCHEMA = build_struct(
    batch_id=LONG,
    round_no=INT,
    cutoff=TIMESTAMP,
    n_writes=LONG,
    n_late=LONG,
    n_ahead=LONG,
)


def finalized_table(folder: str) -> KeyedTable:
    """Return the table of finalized readings, each with the round that finalized it."""
    schema = build_struct(_WRITE_SCHEMA, settled_round=INT)
    return KeyedTable(
        f"{folder}/settled", schema, STATION_KEY, version="seq", time="observed_at"
    )


def late_writes_table(folder: str) -> KeyedTable:
    """Return the table of late writes, deduplicated by ``seq``."""
    return KeyedTable(
        f"{folder}/late",
        _WRITE_SCHEMA,
        ["seq"],
        version="seq",
        time="observed_at",
        tiebreak="round_no",
    )


def future_writes_table(folder: str) -> KeyedTable:
    """Return the table of distinct future-dated writes, whose times are too unreliable to partition by."""
    return KeyedTable(
        f"{folder}/ahead", _WRITE_SCHEMA, ["seq"], version="seq", tiebreak="round_no"
    )


def round_table(folder: str) -> KeyedTable:
    """Return the table of each round's cutoff and distinct write counts: total, late and future-dated."""
    return KeyedTable(
        f"{folder}/rounds",
        _ROUND_SCHEMA,
        ["batch_id"],
        version="batch_id",
        time="cutoff",
    )


def read_pending_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the readings that may still be corrected from the job's checkpointed state."""
    if round_table(folder).read(spark).isEmpty():
        return empty_df(spark, _WRITE_SCHEMA)
    state = spark.read.format("statestore").load(f"{folder}/progress")
    return state.select("value.*").toDF("write").select("write.*")


class _Round(NamedTuple):
    round_no: int = -1
    cutoff: int | None = None


def _get_previous_round(
    spark: SparkSession, rounds: KeyedTable, batch_id: int
) -> _Round:
    previous_rounds = (
        rounds.read(spark)
        .where(F.col("batch_id") < batch_id)
        .orderBy(F.desc("batch_id"))
    )
    return _Round(
        *previous_rounds.select("round_no", F.unix_micros("cutoff")).first() or ()
    )


def _union_finalized_and_arrivals(
    writes: DataFrame, horizon: int, max_lead: int | None
) -> DataFrame:
    """Union the readings finalized by the watermark with every incoming write.

    The aggregation silently drops late rows, so they must be captured from the incoming writes. Both
    branches reuse one round-robin shuffle, so the source is scanned once. ``write`` stays a single
    struct, as in the state store, so each step copies it whole instead of field by field.
    """
    round_no = F.col("round_no") if "round_no" in writes.columns else F.lit(None)
    valid_writes = valid_readings(filter_storable(writes, STATION_KEY)).withColumn(
        "round_no", round_no.cast("int")
    )
    n_partitions = int(writes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    incoming = valid_writes.select(
        F.struct(*_WRITE_SCHEMA.names).alias("write")
    ).repartition(n_partitions)
    is_future = exceeds_max_lead(F.col("write.observed_at"), max_lead)
    # Set future-dated rows to the epoch so the watermark drops them. A filter would be pushed below the shuffle and prevent its reuse.
    event_time = F.when(is_future, F.timestamp_seconds(F.lit(0))).otherwise(
        add_seconds("write.observed_at", _EVENT_TIME_OFFSET)
    )
    with_event_time = incoming.select("write", "write.id", event_time.alias("clock"))
    versions = with_event_time.withWatermark("clock", f"{horizon} seconds").groupBy(
        "id", "clock"
    )
    finalized = versions.agg(F.max("write").alias("write")).select("write")
    finalized = finalized.withColumns(
        {"is_released": F.lit(True), "is_ahead": F.lit(False)}
    )
    return finalized.union(
        incoming.withColumns({"is_released": F.lit(False), "is_ahead": is_future})
    )


def _flag_late_writes(batch: DataFrame, cutoff: int | None) -> DataFrame:
    """Deduplicate finalized and incoming rows, and add ``is_late`` using the previous round's ``cutoff``.

    On-time incoming rows are already in the state store and are only counted, so their ``write`` is null.
    """
    is_late = ~F.col("is_released") & (
        F.unix_micros("write.observed_at") <= F.lit(cutoff).cast("long")
    )
    should_store = F.col("is_released") | is_late | F.col("is_ahead")
    return batch.select(
        "is_released",
        "is_ahead",
        is_late.alias("is_late"),
        "write.seq",
        "write.round_no",
        "write.observed_at",
        F.when(should_store, F.col("write")).alias("write"),
    ).dropDuplicates(["is_released", "seq"])


def start_settling(
    writes: DataFrame,
    folder: str,
    every: float | None = None,
    horizon: int = HORIZON,
    max_lead: int | None = None,
) -> Job:
    """Finalize a stream of flat rows with ``seq`` and ``pos``, allowing ``horizon`` seconds for corrections.

    Rounds use the input's ``round_no`` if present. Otherwise they count from 0 and the rows' ``round_no`` is null.
    """
    finalized, late_writes, future_writes, rounds = (
        finalized_table(folder),
        late_writes_table(folder),
        future_writes_table(folder),
        round_table(folder),
    )
    last_round: _Round | None = None

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal last_round
        spark, is_finalized, event_micros = (
            batch.sparkSession,
            F.col("is_released"),
            F.unix_micros("observed_at"),
        )
        last_round = last_round or _get_previous_round(spark, rounds, batch_id)
        max_event_micros = F.max(F.when(~F.col("is_ahead"), event_micros))
        with cached(_flag_late_writes(batch, last_round.cutoff)) as flagged_df:
            stats = flagged_df.agg(
                F.count_if(is_finalized).alias("n_released"),
                F.count_if(~is_finalized).alias("n_writes"),
                F.count_if("is_late").alias("n_late"),
                F.count_if("is_ahead").alias("n_ahead"),
                F.max(F.when(~is_finalized, F.col("round_no"))).alias("round_no"),
                F.greatest(
                    max_event_micros - horizon * _MICROS_PER_SECOND,
                    F.lit(last_round.cutoff),
                ).alias("cutoff"),
            ).first()
            # Spark emits a reading in the batch after the round that finalizes it.
            if stats.n_released:
                finalized_df = flagged_df.where(is_finalized).select("write.*")
                finalized.upsert(
                    finalized_df.withColumn(
                        "settled_round", F.lit(last_round.round_no)
                    ),
                    batch_id,
                )
            if stats.n_late:
                late_writes.upsert(
                    flagged_df.where("is_late").select("write.*"), batch_id
                )
            if stats.n_ahead:
                future_writes.upsert(
                    flagged_df.where("is_ahead").select("write.*"), batch_id
                )
        if stats.n_writes:
            last_round = _Round(
                last_round.round_no + 1 if stats.round_no is None else stats.round_no,
                stats.cutoff,
            )
            rounds.upsert(
                single_row_df(
                    spark,
                    {**stats.asDict(), **last_round._asdict(), "batch_id": batch_id},
                    _ROUND_SCHEMA,
                ),
                batch_id,
            )
            logger.info(
                "round %d: %d of %d writes were late",
                last_round.round_no,
                stats.n_late,
                stats.n_writes,
            )

    combined, checkpoint_path = (
        _union_finalized_and_arrivals(writes, horizon, max_lead),
        f"{folder}/progress",
    )
    return for_each_batch(
        combined,
        route_batch,
        checkpoint_path,
        every,
        compacts=[finalized, late_writes, future_writes, rounds],
    )
