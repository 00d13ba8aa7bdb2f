"""Convert API responses to messages, and messages to flat rows.

Every step is a projection or a filter, so the same code works for batch and streaming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from aneroid.functions import documents
from aneroid.functions.columns import evaluate_once
from aneroid.functions.measures import kelvin_to_celsius
from aneroid.functions.times import parse_time, format_timestamp
from aneroid.schema import (
    CONDITION_SCHEMA,
    FLAT_COLUMNS,
    MESSAGE_DOCUMENT_SCHEMA,
    RESPONSE_DOCUMENT_SCHEMA,
    flat_column_name,
    select_fields,
    build_struct,
)

# The ``message_error_reason`` values that exclude a message from the table.
DROP_REASONS = ("malformed", "no_condition", "no_key")


def decode_value(value_col: str = "value") -> Column:
    """Decode a message's bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(F.col(value_col).cast("string"))


def parse_messages(
    messages: DataFrame, *fields: str, **extra_fields: DataType
) -> DataFrame:
    """Parse each message value into ``document``, which is null unless it is a single JSON object.

    Pass top-level ``fields`` to parse only those. ``extra_fields`` declares fields that are not
    in the standard document schema.
    """
    schema = build_struct(
        (
            select_fields(MESSAGE_DOCUMENT_SCHEMA, *fields)
            if fields
            else MESSAGE_DOCUMENT_SCHEMA
        ),
        **extra_fields,
    )
    document = evaluate_once(documents.parse_observation("_text", schema))
    return (
        messages.withColumn("_text", decode_value())
        .withColumn("document", document)
        .drop("_text")
    )


def parse_responses(responses: DataFrame, *fields: str) -> DataFrame:
    """Parse each response body into ``document``, which is null unless it is a single JSON object."""
    schema = (
        select_fields(RESPONSE_DOCUMENT_SCHEMA, *fields)
        if fields
        else RESPONSE_DOCUMENT_SCHEMA
    )
    return responses.withColumn(
        "document", evaluate_once(documents.parse_observation("body", schema))
    )


def message_error_reason(key_cols: Sequence[str]) -> Column:
    """Return the reason a parsed message is excluded from the dashboard, or null if it is valid.

    Messages flagged ``bad_time`` are still stored.
    """
    has_null_key = F.array_contains(
        F.array(*[F.col(f"document.{name}").isNull() for name in key_cols]), True
    )
    return (
        F.when(F.col("document").isNull(), "malformed")
        .when(~documents.has_condition("document"), "no_condition")
        .when(has_null_key, "no_key")
        .when(parse_time("document.dt").isNull(), "bad_time")
    )


def call_outcome() -> Column:
    """Classify an API call by its parsed response. Only ``complete`` responses are published."""
    return (
        F.when(F.col("body").isNull(), "no_body")
        .when(F.col("document").isNull(), "malformed")
        .when(documents.is_complete("document"), "complete")
        .when(~F.col("document.cod").eqNullSafe(200), "refused")
        .otherwise("incomplete")
    )


def filter_complete(
    parsed_df: DataFrame, required_fields: Sequence[str] = documents.REQUIRED_FIELDS
) -> DataFrame:
    """Keep parsed responses that have all ``required_fields`` and an icon in their first condition."""
    return parsed_df.where(documents.is_complete("document", required_fields))


def message_value() -> Column:
    """Serialize a parsed response, setting ``dt`` to the fetch time and expanding the icon URL."""
    enriched_document = (
        F.col("document")
        .withField("dt", format_timestamp("fetched_at"))
        .withField("weather", documents.expand_icon_url("document.weather"))
    )
    return documents.encode_observation(enriched_document)


def to_messages(parsed_df: DataFrame) -> DataFrame:
    """Return a ``(seq, value)`` message for each complete response."""
    return filter_complete(parsed_df).select("seq", message_value().alias("value"))


def flatten_observation(
    parsed_df: DataFrame, passthrough_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Flatten ``document`` into columns alongside ``passthrough_cols``. ``weather`` stays an array."""
    columns = []
    for field in parsed_df.schema["document"].dataType:
        path = f"document.{field.name}"
        if isinstance(field.dataType, StructType):
            subfields = field.dataType.names
            columns += [
                f"{path}.{subfield} AS {flat_column_name(field.name, subfield)}"
                for subfield in subfields
            ]
        else:
            columns.append(path)
    return parsed_df.selectExpr(*passthrough_cols, *columns)


def explode_conditions(flattened_df: DataFrame) -> DataFrame:
    """Explode ``weather`` into ``pos`` and ``condition``. Null or empty arrays produce no rows."""
    return flattened_df.select(
        "*", F.posexplode("weather").alias("pos", "condition")
    ).drop("weather")


def project_flat(
    exploded_df: DataFrame, passthrough_cols: Sequence[str] = ("seq", "pos")
) -> DataFrame:
    """Select ``passthrough_cols`` and the 30 flat columns in table order, deriving Celsius from ``temp``."""
    condition_cols = {
        flat_column_name("weather", name): F.col(f"condition.{name}")
        for name in CONDITION_SCHEMA.names
    }
    derived_df = exploded_df.withColumns(
        {**condition_cols, "temp_celsius": kelvin_to_celsius("temp")}
    )
    return derived_df.select(*passthrough_cols, *FLAT_COLUMNS)


def flatten_parsed_conditions(parsed_df: DataFrame) -> DataFrame:
    """Flatten parsed messages to one row per condition, with ``seq`` and ``pos``."""
    return project_flat(explode_conditions(flatten_observation(parsed_df)))


def parse_flat_conditions(messages: DataFrame) -> DataFrame:
    """Parse well-formed messages into one flat row per condition, with ``seq`` and ``pos``."""
    return flatten_parsed_conditions(parse_messages(messages))


def filter_storable(conditions: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the rows a keyed table accepts: first conditions with no null key column."""
    return conditions.where(F.col("pos") == 0).dropna(subset=list(key_cols)).drop("pos")
