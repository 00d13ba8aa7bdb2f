"""The topic between publisher and consumer, backed by Kafka or a directory of Parquet files.

Both backends return ``seq``, ``topic_partition``, ``topic_offset``, ``received_at`` and ``value``,
where a higher ``seq`` means a later message. Delivery is at least once, and the publisher-assigned
``seq`` is preserved. Partitions and offsets are assigned by a broker, so they are null for messages
published to a directory, which are ordered by ``seq`` alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.schema import MESSAGE_SCHEMA
from aneroid.sources import folders

_KAFKA_SCHEME = "kafka://"
_SEQ_HEADER = "seq"
_OFFSETS_PER_MILLISECOND = 1_000_000


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files."""

    path: str
    max_files_per_batch: int | None = None

    def ensure_topic(self, spark: SparkSession) -> None:
        """Create the directory so that consumers can start before any message is published."""
        folders.make_folder(spark, self.path)

    def read_messages(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the beginning of the topic."""
        return folders.stream_files(
            spark, self.path, MESSAGE_SCHEMA, "parquet", self.max_files_per_batch
        )

    def scan_messages(self, spark: SparkSession) -> DataFrame:
        """Read all published messages as a batch."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def end_offsets(
        self, spark: SparkSession, since: datetime | None = None
    ) -> dict[int, int]:
        """Return each partition's highest offset, optionally only from files modified at or after ``since``."""
        messages_df = self.scan_messages(spark)
        if since is not None:
            messages_df = messages_df.where(
                F.col("_metadata.file_modification_time") >= since
            )
        offsets_df = messages_df.select("topic_partition", "topic_offset").dropna()
        return dict(offsets_df.groupBy("topic_partition").max("topic_offset").collect())

    def publish_messages(self, messages_df: DataFrame) -> None:
        """Append ``(seq, value)`` rows."""
        output_df = messages_df.select(
            "seq", F.current_timestamp().alias("received_at"), "value"
        )
        output_df.write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session needs the ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str
    max_messages_per_batch: int = 10_000_000
    max_block_ms: int = 5000

    @property
    def read_options(self) -> dict[str, str]:
        """Source options that start at the earliest offset and tolerate data loss on the broker."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "includeHeaders": "true",
        }

    @property
    def write_options(self) -> dict[str, str]:
        """Sink options that fail the batch instead of blocking indefinitely on an unresponsive broker."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.max.block.ms": str(self.max_block_ms),
        }

    def ensure_topic(self, spark: SparkSession) -> None:
        """No-op: topic creation is left to the broker."""

    def read_messages(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest retained offset."""
        reader = spark.readStream.format("kafka").options(**self.read_options)
        batch_options = {
            "maxOffsetsPerTrigger": self.max_messages_per_batch,
            **_min_partitions_option(spark),
        }
        return from_kafka(reader.options(**batch_options).load())

    def scan_messages(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch."""
        reader = spark.read.format("kafka").options(
            **self.read_options, **_min_partitions_option(spark)
        )
        return from_kafka(reader.load())

    def end_offsets(
        self, spark: SparkSession, since: datetime | None = None
    ) -> dict[int, int]:
        """Return an empty dict, as Spark already reports Kafka end offsets in each batch's progress."""
        return {}

    def publish_messages(self, messages_df: DataFrame) -> None:
        """Publish each ``value`` without a key, so a high-volume station cannot create a hot partition."""
        to_kafka(messages_df).write.format("kafka").options(**self.write_options).save()


Topic = FolderTopic | KafkaTopic


def _min_partitions_option(spark: SparkSession) -> dict[str, int]:
    """Return the option that splits offset ranges, so few or skewed partitions do not bottleneck parsing."""
    return {"minPartitions": spark.sparkContext.defaultParallelism}


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert ``(seq, value)`` rows to Kafka records, with ``seq`` as a decimal string in a header."""
    seq_bytes = F.col("seq").cast("string").cast("binary")
    seq_header = F.struct(F.lit(_SEQ_HEADER).alias("key"), seq_bytes.alias("value"))
    return messages_df.select("value", F.array(seq_header).alias("headers"))


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, reading ``seq`` from the header.

    Records from other publishers lack the header. Offsets are only ordered within a partition, so
    the fallback ``seq`` combines timestamp and offset, and sorts after publisher-assigned values.
    """
    seq_header = F.get(
        F.filter("headers", lambda header: header["key"] == _SEQ_HEADER), 0
    )
    offset_tiebreak = F.col("offset") % _OFFSETS_PER_MILLISECOND
    fallback_seq = (
        F.unix_millis("timestamp") * _OFFSETS_PER_MILLISECOND + offset_tiebreak
    )
    return records_df.select(
        F.coalesce(
            seq_header["value"].cast("string").try_cast("long"), fallback_seq
        ).alias("seq"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("received_at"),
        "value",
    )


def open_topic(location: str) -> Topic:
    """Open a topic from a ``kafka://host:port[,host:port]/name`` URI or a directory path."""
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(location)
    servers, _, topic_name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not topic_name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/name, got {location}")
    return KafkaTopic(servers, topic_name)
