"""Schemas for the nested weather document, its flattened form and the pipeline's tables.

The nested document is declared once; the flat columns and every table schema derive from it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_struct(
    *base_schemas: Iterable[StructField], **fields: DataType
) -> StructType:
    """Build a struct from the fields of ``base_schemas``, followed by ``fields`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Select the named fields of ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


CONDITION_SCHEMA = build_struct(id=INT, main=TEXT, description=TEXT, icon=TEXT)


def _document_schema(fraction: DataType, time: DataType) -> StructType:
    """Build the schema of the weather API's current-weather document, in the API's field order."""
    return build_struct(
        coord=build_struct(lon=fraction, lat=fraction),
        weather=ArrayType(CONDITION_SCHEMA),
        base=TEXT,
        main=build_struct(
            temp=fraction,
            feels_like=fraction,
            temp_min=fraction,
            temp_max=fraction,
            pressure=INT,
            humidity=INT,
            sea_level=INT,
            grnd_level=INT,
        ),
        visibility=INT,
        wind=build_struct(speed=fraction, deg=INT),
        clouds=build_struct(all=INT),
        dt=time,
        sys=build_struct(type=INT, id=INT, country=TEXT, sunrise=INT, sunset=INT),
        timezone=INT,
        id=LONG,
        name=TEXT,
        cod=INT,
        temp_celsius=fraction,
    )


# API response format: dt is epoch seconds, and fractional values are doubles so that publishing
# does not lose precision.
RESPONSE_DOCUMENT_SCHEMA = _document_schema(fraction=DOUBLE, time=LONG)
# Topic message format: dt is the fetch time, as a string.
MESSAGE_DOCUMENT_SCHEMA = _document_schema(fraction=FLOAT, time=TEXT)


def flat_column_name(parent: str, leaf: str) -> str:
    """Return the flattened column name of a nested field. Fields under ``main`` get no prefix."""
    return leaf if parent == "main" else f"{parent}_{leaf}"


def _flatten_fields(schema: StructType) -> Iterable[StructField]:
    for field in schema:
        data_type = getattr(field.dataType, "elementType", field.dataType)
        if isinstance(data_type, StructType):
            for leaf in data_type:
                yield StructField(
                    flat_column_name(field.name, leaf.name), leaf.dataType
                )
        else:
            yield field


OBSERVATION_SCHEMA = build_struct(
    sorted(
        _flatten_fields(MESSAGE_DOCUMENT_SCHEMA), key=lambda field: field.name != "id"
    )
)
FLAT_COLUMNS = tuple(OBSERVATION_SCHEMA.names)

STATION_KEY = ("id", "dt")
SINGLE_CITY_KEY = ("dt",)

RESPONSE_SCHEMA = build_struct(
    seq=LONG, station_id=LONG, attempt=INT, fetched_at=TIMESTAMP, body=TEXT
)
MESSAGE_SCHEMA = build_struct(
    seq=LONG,
    topic_partition=INT,
    topic_offset=LONG,
    received_at=TIMESTAMP,
    value=BinaryType(),
)
WRITE_SCHEMA = build_struct(
    build_struct(seq=LONG, pos=INT, batch=INT), OBSERVATION_SCHEMA
)
POLL_SCHEMA = build_struct(build_struct(poll=INT), OBSERVATION_SCHEMA)
STATION_SCHEMA = build_struct(
    id=LONG,
    name=TEXT,
    country=TEXT,
    coord_lon=DOUBLE,
    coord_lat=DOUBLE,
    poll_seconds=INT,
)
LOOKUP_SCHEMA = build_struct(
    lookup_id=LONG,
    station_id=LONG,
    coord_lon=DOUBLE,
    coord_lat=DOUBLE,
    wanted_at=TIMESTAMP,
)
