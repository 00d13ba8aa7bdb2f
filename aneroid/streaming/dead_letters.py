"""Dead-letter queue (DLQ) for storing and reprocessing messages that the consumer drops.

Topic retention is limited, so a producer bug noticed days later would cause permanent data loss.
To prevent this, the consumer can store each dropped message, byte for byte, as a *dead letter*.
Once the cause is understood, ``redrive`` repairs the messages and upserts their readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.functions.documents import has_condition
from aneroid.operators.ingest import (
    DROP_REASONS,
    flatten_parsed_conditions,
    message_error_reason,
    parse_messages,
    filter_storable,
)
from aneroid.schema import BOOLEAN, CONDITION_SCHEMA, MESSAGE_SCHEMA, TEXT, build_struct
from aneroid.session import materialize
from aneroid.sources.observations import ObservationTable
from aneroid.sources.tables import KeyedTable

_DEAD_LETTER_SCHEMA = build_struct(MESSAGE_SCHEMA, reason=TEXT, recovered=BOOLEAN)
_DELIVERY_COLUMNS = ("seq", "topic_partition", "topic_offset", "received_at")


def dead_letter_table(path: str) -> KeyedTable:
    """Return the dead-letter table, with one row per dropped message, partitioned by arrival date.

    Once set, the ``recovered`` flag is never reset.
    """
    return KeyedTable(
        path,
        _DEAD_LETTER_SCHEMA,
        _DELIVERY_COLUMNS,
        version="recovered",
        time="received_at",
    )


def is_dropped() -> Column:
    """Return whether a message's ``fault`` is one of the ``DROP_REASONS``."""
    return F.nvl("fault", F.lit("")).isin(*DROP_REASONS)


def to_dead_letters(validated_df: DataFrame) -> DataFrame:
    """Convert dropped messages to ``dead_letter_table`` rows, rebalanced to avoid small files.

    The input must have a ``fault`` column.
    """
    dropped_df = validated_df.where(is_dropped()).withColumns(
        {"reason": F.col("fault"), "recovered": F.lit(False)}
    )
    return dropped_df.select(*_DEAD_LETTER_SCHEMA.names).hint("rebalance")


def read_pending_dead_letters(
    spark: SparkSession, path: str, since: str | None = None
) -> DataFrame:
    """Read unrecovered dead letters, optionally only those received on or after the UTC date ``since``."""
    dead_letters = dead_letter_table(path).read_between(spark, since, None)
    return dead_letters.where(~F.col("recovered")).select(
        *MESSAGE_SCHEMA.names, "reason"
    )


def _with_unknown_condition(parsed_df: DataFrame) -> DataFrame:
    unknown_conditions = F.array(F.lit(None).cast(CONDITION_SCHEMA))
    weather = F.when(has_condition("document"), F.col("document.weather")).otherwise(
        unknown_conditions
    )
    return parsed_df.withColumn(
        "document", F.col("document").withField("weather", weather)
    )


def redrive(
    spark: SparkSession,
    path: str,
    table: ObservationTable,
    repair_expr: Column | None = None,
    conditionless: bool = False,
    since: str | None = None,
) -> DataFrame:
    """Reprocess pending dead letters, and return the number retried and recovered per ``reason``.

    ``repair_expr`` computes a corrected string or binary payload from a message's ``value``; the
    dead-letter table keeps the original. If ``conditionless`` is set, readings without a weather
    condition are stored with a null condition.

    Readings are upserted with their message's original ``seq``, so they never overwrite newer rows in a
    Parquet table, and the consumer can keep running. Dead letters are marked as recovered only after
    the upsert, so an interrupted call is safe to retry.
    """
    pending_df = read_pending_dead_letters(spark, path, since).withColumn(
        "original", F.col("value")
    )
    parsed_df = parse_messages(
        pending_df
        if repair_expr is None
        else pending_df.withColumn("value", repair_expr.cast("binary"))
    )
    if conditionless:
        parsed_df = _with_unknown_condition(parsed_df)
    validated_df = parsed_df.withColumn("fault", message_error_reason(table.key))
    retried_df = materialize(
        validated_df.withColumns(
            {"value": F.col("original"), "recovered": ~is_dropped()}
        ).drop("original")
    )

    recovered_df = retried_df.where("recovered")
    table.ensure_table(spark)
    table.upsert(filter_storable(flatten_parsed_conditions(recovered_df), table.key))
    dead_letter_table(path).upsert(recovered_df)
    return retried_df.groupBy("reason").agg(
        F.count("*").alias("n_tried"), F.count_if("recovered").alias("n_recovered")
    )
