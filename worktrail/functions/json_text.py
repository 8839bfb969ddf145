"""Strict JSON parsing and JSON type detection."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    substr,
    substring,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

DATE_FORMAT = "yyyy-MM-dd"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TAG = " "
# Randomized so that input records cannot collide with or forge the key.
_SENTINEL_KEY = "seal" + secrets.token_hex(8)

# Match numeric literals that Spark would reformat, and the text leading up to the next one.
_NONCANONICAL_NUMBER = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?=\s*+[,}])"
)
_UP_TO_NONCANONICAL_NUMBER = (
    rf'\G(?:"(?:[^"\\]++|\\(?s:.))*+"|[^":]++|:(?!\s*+{_NONCANONICAL_NUMBER}))*+:\s*+'
)


def is_blank(text: Column) -> Column:
    return ~text.rlike(r"(?U)\S")


def with_parsed_json(
    df: DataFrame,
    output_col: str,
    text: Column,
    schema: DataType,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Parse ``text`` into ``output_col``, which is null unless the text is exactly one JSON object.

    Fields of the wrong type become null, or fail the job in ``FAILFAST`` mode.

    Spark ignores trailing content after the first value. To detect it, the text is wrapped in an
    array with a sentinel that must parse as the second element. Spark can also treat a syntax error
    as a type mismatch and continue, so corrupt records are parsed again to check only their syntax.
    """
    prefix = f'{{"{_SENTINEL_KEY}":['
    suffix = f',{{"{_SENTINEL_KEY}":"1"}}],"complete":true}}'
    is_struct = isinstance(schema, StructType)
    element_type = (
        StructType([*schema]).add(_SENTINEL_KEY, StringType()) if is_struct else schema
    )
    marker_schema = StructType().add("complete", BooleanType())
    wrapper_schema = (
        StructType([*marker_schema])
        .add(_SENTINEL_KEY, ArrayType(element_type))
        .add("faulty", StringType())
    )
    options = {
        **_STRICT_JSON_OPTIONS,
        "mode": mode,
        "columnNameOfCorruptRecord": "faulty",
    }
    is_complete, elements, corrupt_record = (
        col(output_col)[field] for field in wrapper_schema.names
    )
    is_well_formed = is_complete & (
        corrupt_record.isNull()
        | from_json(corrupt_record, marker_schema, _STRICT_JSON_OPTIONS).complete
    )
    has_sentinel = get(elements, 1)[_SENTINEL_KEY].isNotNull()
    value = (
        get(elements, 0).dropFields(_SENTINEL_KEY) if is_struct else get(elements, 0)
    )
    wrapped_json = concat(lit(prefix), text, lit(suffix))
    parsed_df = df.withColumn(
        output_col, from_json(wrapped_json, wrapper_schema, options)
    )
    return parsed_df.withColumn(output_col, when(is_well_formed & has_sentinel, value))


def quote_noncanonical_numbers(text: Column, integer_key: str) -> Column:
    """Quote numeric values such as ``1.50``, ``1e3`` and ``-0`` in the JSON ``text``.

    This preserves their formatting when parsed into a string field. Of these, only ``-0`` is also a
    valid integer, so it is rewritten to ``0`` under ``integer_key``.
    """
    normalized = regexp_replace(
        text, rf'("{integer_key}"\s*+:\s*+)-(?=0\s*+[,}}])', "$1"
    )
    quoted = regexp_replace(
        normalized, f"({_UP_TO_NONCANONICAL_NUMBER})({_NONCANONICAL_NUMBER})", '$1"$2"'
    )
    return when(text.rlike(rf":\s*+{_NONCANONICAL_NUMBER}"), quoted).otherwise(text)


def parse_strict_date(text: Column) -> Column:
    """Parse ``text`` as a ``DATE_FORMAT`` date in years 1 to 9999, returning null if invalid."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def tag_strings(text: Column) -> Column:
    """Prefix every string in the JSON ``text``, including keys, with a space as a type tag.

    Spark parses any JSON value into a string field, making ``"7"`` and ``7`` indistinguishable.
    After tagging, the first character of a parsed value identifies its type. Escaped backslashes
    and quotes are first rewritten as Unicode escapes, so every remaining quote delimits a string.
    The space added after a closing quote is insignificant whitespace.
    """
    for character in ("\\", '"'):
        text = replace(text, lit("\\" + character), lit(f"\\u{ord(character):04x}"))
    return replace(text, lit('"'), lit('"' + _TAG))


def tagged_key(name: str) -> str:
    """Return the key ``name`` as it appears in tagged JSON."""
    return _TAG + name


def tagged_schema(schema: DataType) -> DataType:
    """Convert ``schema`` for parsing tagged JSON, reading every leaf value as a string."""
    if isinstance(schema, ArrayType):
        return ArrayType(tagged_schema(schema.elementType))
    if isinstance(schema, StructType):
        fields = (
            StructField(tagged_key(f.name), tagged_schema(f.dataType)) for f in schema
        )
        return StructType(list(fields))
    return StringType()


def strip_tag(tagged: Column) -> Column:
    """Remove the tag prefix from a key or string value."""
    return substr(tagged, lit(len(_TAG) + 1))


def json_type(tagged: Column) -> Column:
    """Return the JSON type name of a value parsed as a string from tagged JSON."""
    first_char = substring(tagged, 1, 1)
    return (
        when(tagged.isNull(), "null")
        .when(first_char == _TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def is_string(tagged: Column) -> Column:
    """Return whether a tagged value is a string, or null for null input."""
    return tagged.startswith(_TAG)


def is_integer(tagged: Column) -> Column:
    """Return whether a tagged value is a 64-bit integer, or null for null input."""
    is_valid = tagged.rlike(r"\A-?\d+\z") & tagged.try_cast("bigint").isNotNull()
    return when(tagged.isNotNull(), is_valid)


def is_date(tagged: Column) -> Column:
    """Return whether a tagged value is a valid ``DATE_FORMAT`` string, or null for null input."""
    is_valid = is_string(tagged) & parse_strict_date(strip_tag(tagged)).isNotNull()
    return when(tagged.isNotNull(), is_valid)
