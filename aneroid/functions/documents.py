"""Parsing, validation, transformation and serialisation of JSON weather documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, StructType

from aneroid.functions.columns import as_column
from aneroid.schema import MESSAGE_DOCUMENT_SCHEMA, TEXT, build_struct

# The weather service's image URL template, formatted with an icon code.
ICON_URL = "https://openweathermap.org/img/wn/%s@2x.png"

# A response is published only if it has all of these, and an icon for its first condition.
REQUIRED_FIELDS = (
    "main.temp",
    "main.humidity",
    "main.pressure",
    "wind.speed",
    "wind.deg",
    "clouds.all",
    "visibility",
)

_STRICT_JSON = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'misfit')"
)
# Type names that schema_of_variant returns for JSON numbers.
_NUMERIC_TYPES_PATTERN = "BIGINT|DECIMAL|DOUBLE"
# Match JSON strings and numbers, and tag their type by rewriting them as ":content" and "number:".
_SCALAR_PATTERN = r""""((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)"""
_TAGGED_SCALAR_REPLACEMENT = '"$2:$1"'
# Matches the start of a string field that from_json coerced from anything but a string or integer.
_NON_STRING_PATTERN = r"""\n(?:[{\[]|true|false|-?\d+\.\d|"?-?Infinity)"""


def parse_observation(
    json_col: str, schema: StructType = MESSAGE_DOCUMENT_SCHEMA
) -> Column:
    """Parse the column named ``json_col``, returning null unless it holds exactly one JSON object.

    Unknown fields are ignored, and a missing or mistyped field becomes null without affecting the
    others. String fields also accept numbers, as their literal text. Duplicate keys take the last value.

    ``from_json`` is more lenient: it partially parses truncated documents, ignores trailing content,
    and coerces objects and booleans to strings. The input is therefore wrapped in an array between
    two sentinels. They hold the input's own hash, so it cannot forge them, and both stay in position
    only if it is a single complete value. The few documents flagged as corrupt or possibly coerced
    are reparsed field by field. The expression is written as SQL because it has hundreds of nodes,
    which would each cost a call into the JVM.
    """
    sentinel = """'{"seal":"', seal, '"}'"""
    wrapped_json = f"'[', {sentinel}, ',', `{json_col}`, ',', {sentinel}, ']'"
    envelope_schema = build_struct(
        documents=ArrayType(build_struct(schema, seal=TEXT)), misfit=TEXT
    ).simpleString()
    fast_parse = f"""from_json(concat('{{"documents":', {wrapped_json}, '}}'), '{envelope_schema}', {_STRICT_JSON})"""
    sentinel_parse = f"from_json(concat({wrapped_json}), 'ARRAY<STRUCT<seal STRING>>', {_STRICT_JSON})"

    def has_valid_sentinels(array: str) -> str:
        return (
            f"size({array}) = 3 AND {array}[0].seal = seal AND {array}[2].seal = seal"
        )

    document = "get(quick.documents, 1)"
    string_fields = ", ".join(["''", *_iter_string_fields(document, schema)])
    fields = ", ".join(f"'{name}', {document}.`{name}`" for name in schema.names)
    tagged_json = f"regexp_replace(`{json_col}`, r'{_SCALAR_PATTERN}', '{_TAGGED_SCALAR_REPLACEMENT}')"
    result_sql = f"""CASE
        WHEN quick.misfit IS NULL AND NOT concat_ws('\\n', {string_fields}) RLIKE r'{_NON_STRING_PATTERN}'
            THEN if({has_valid_sentinels("quick.documents")} AND {document} IS NOT NULL,
                named_struct({fields}), NULL)
        WHEN {_let("seals", sentinel_parse, has_valid_sentinels("seals") + " AND seals[1] IS NOT NULL")}
            THEN {_parse_object_sql(tagged_json, schema, 0)}
    END"""
    return F.expr(
        _let("seal", f"md5(`{json_col}`)", _let("quick", fast_parse, result_sql))
    )


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _iter_string_fields(path: str, data_type: DataType) -> Iterator[str]:
    data_type = getattr(data_type, "elementType", data_type)
    if data_type == TEXT:
        yield path
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_string_fields(f"{path}.`{field.name}`", field.dataType)


def _parse_object_sql(tagged_json: str, schema: StructType, depth: int) -> str:
    """Build SQL that parses a JSON object with tagged scalars as ``schema``, one level at a time."""
    raw = f"raw{depth}"
    raw_schema = ", ".join(f"`:{name}` STRING" for name in schema.names)
    fields = [
        f"'{f.name}', {_cast_value_sql(f'{raw}.`:{f.name}`', f.dataType, depth + 1)}"
        for f in schema
    ]
    return _let(
        raw,
        f"from_json({tagged_json}, '{raw_schema}')",
        f"named_struct({', '.join(fields)})",
    )


def _cast_value_sql(raw: str, data_type: DataType, depth: int) -> str:
    """Build SQL that casts a tagged scalar or other raw JSON value to ``data_type``, or null on mismatch."""
    if isinstance(data_type, StructType):
        return f"if(startswith({raw}, '{{'), {_parse_object_sql(raw, data_type, depth)}, NULL)"
    if isinstance(data_type, ArrayType):
        element_lambda = f"item{depth} -> {_cast_value_sql(f'item{depth}', data_type.elementType, depth + 1)}"
        return f"if(startswith({raw}, '['), transform(from_json({raw}, 'ARRAY<STRING>'), {element_lambda}), NULL)"
    number_pattern = r"^-?\d+:" if isinstance(data_type, IntegralType) else r"^-?\d"
    number_cast = (
        f"try_cast(substring_index({raw}, ':', 1) AS {data_type.simpleString()})"
    )
    string_branch = (
        f"WHEN startswith({raw}, ':') THEN substr({raw}, 2)"
        if data_type == TEXT
        else ""
    )
    return f"CASE {string_branch} WHEN {raw} RLIKE r'{number_pattern}' THEN {number_cast} END"


def is_mistyped(value: Column, type_name: Column) -> Column:
    """Check whether a variant is non-null and its JSON type does not match the expected type.

    ``type_name`` holds a Spark ``typeName()``. A number in a string field counts as mistyped.
    """
    actual_type = F.schema_of_variant(value)
    type_matches = (
        F.when(
            type_name == "integer",
            (actual_type == "BIGINT") & value.try_cast("int").isNotNull(),
        )
        .when(type_name == "long", actual_type == "BIGINT")
        .when(type_name == "float", actual_type.rlike(f"^(?:{_NUMERIC_TYPES_PATTERN})"))
        .when(type_name == "string", actual_type == "STRING")
        .when(type_name == "array", actual_type.startswith("ARRAY"))
        .when(type_name == "struct", actual_type.startswith("OBJECT"))
    )
    return value.isNotNull() & ~F.is_variant_null(value) & ~type_matches


def encode_observation(document: Column | str) -> Column:
    """Serialise the document as UTF-8 JSON. Null fields are omitted and parse back as null."""
    return F.to_json(document, {"ignoreNullFields": "true"}).cast("binary")


def expand_icon_url(conditions: Column | str) -> Column:
    """Replace the first condition's icon code with its image URL."""

    def expand_first_icon(condition: Column, index: Column) -> Column:
        with_url = condition.withField(
            "icon", F.format_string(ICON_URL, condition.icon)
        )
        return F.when((index == 0) & condition.icon.isNotNull(), with_url).otherwise(
            condition
        )

    return F.transform(conditions, expand_first_icon)


def has_condition(document: Column | str) -> Column:
    """Check whether the document has at least one weather condition, counting null elements."""
    conditions = as_column(document)["weather"]
    return conditions.isNotNull() & (F.size(conditions) > 0)


def is_complete(
    document_col: str, required_fields: Sequence[str] = REQUIRED_FIELDS
) -> Column:
    """Check whether the document has all required fields and an icon for its first condition."""
    complete = F.get(f"{document_col}.weather", 0).icon.isNotNull()
    for path in required_fields:
        complete &= F.col(f"{document_col}.{path}").isNotNull()
    return complete
