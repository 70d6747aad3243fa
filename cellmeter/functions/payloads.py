"""JSON parsing and serialisation for message payloads."""

from collections.abc import Callable
from functools import cache, reduce
from operator import or_
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from cellmeter.functions.clock import parse_timestamp
from cellmeter.functions.measures import is_finite
from cellmeter.schemas import EVENT_ATTRIBUTES, PAYLOAD, build_schema

# Explicit options also keep Catalyst from pruning the schema to the fields a filter reads,
# which would hide a type mismatch in any other field.
_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}
_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}

_NUMERIC_FIELD_TYPES = {
    f.name: f.dataType for f in PAYLOAD if isinstance(f.dataType, NumericType)
}
_DOUBLE_FIELDS = [
    name for name, dtype in _NUMERIC_FIELD_TYPES.items() if dtype == DoubleType()
]
_QUOTED_DOUBLE_PATTERN = '([{,]"(?:' + "|".join(_DOUBLE_FIELDS) + ')":)"([^"]+)"'

_STRING_FIELDS = [f.name for f in EVENT_ATTRIBUTES if f.dataType == StringType()]
_NUMBER_IN_STRING_FIELD_PATTERN = (
    r'([{,]\s*"(?:' + "|".join(_STRING_FIELDS) + r')"\s*:\s*)([-+\dNI][-+.\w]*)'
)

# Field used to wrap payloads for parsing. The name is random so producers cannot spoof it.
_SENTINEL_FIELD = f"seal_{token_hex(12)}"


def decode_json_text(payload_col: str) -> Column:
    """Decode a binary or string column to JSON text, returning null for invalid UTF-8.

    Spark would parse ``+INF`` as a number. Escaping it prevents that without altering strings.
    """
    text = try_validate_utf8(col(payload_col).cast("string"))
    return replace(text, lit("INF"), lit(r"IN\u0046"))


def parse_json_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse ``text``, returning null unless it is exactly one JSON object matching ``schema``.

    ``from_json`` ignores trailing content after the first object. To detect it, the text is wrapped
    in an array with a sentinel, which is the second element only if the text was a single value.
    """
    is_struct = isinstance(schema, StructType)
    element_schema = (
        build_schema(schema, **{_SENTINEL_FIELD: StringType()}) if is_struct else schema
    )
    envelope = from_json(
        concat(
            lit(f'{{"{_SENTINEL_FIELD}":['),
            text,
            lit(f',{{"{_SENTINEL_FIELD}":"intact"}}]}}'),
        ),
        build_schema(
            **{_SENTINEL_FIELD: ArrayType(element_schema)}, corrupt=StringType()
        ),
        _READ_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        value = get(parsed[_SENTINEL_FIELD], 0)
        sentinel = get(parsed[_SENTINEL_FIELD], 1)[_SENTINEL_FIELD]
        is_valid = isnull(parsed.corrupt) & sentinel.isNotNull()
        return when(is_valid, value.dropFields(_SENTINEL_FIELD) if is_struct else value)

    return _evaluate_once(envelope, unwrap)


def prefix_json_strings(text: Column) -> Column:
    """Prefix every JSON string, including keys, with a space.

    ``from_json`` reads 12 and "12" as the same string; the prefix distinguishes them. A space is
    inserted after every quote, which does not affect whether the JSON is valid.
    """
    return replace(text, lit('"'), lit('" '))


def strip_string_prefix(prefixed: Column) -> Column:
    """Restore a key or string value modified by ``prefix_json_strings``."""
    return replace(substr(prefixed, lit(2)), lit('" '), lit('"'))


def json_type(value: Column) -> Column:
    """Infer the JSON type of a value parsed as a string from ``prefix_json_strings`` output."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(" "), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


@cache
def decoding_steps(payload_col: str, output_col: str) -> tuple[Column, ...]:
    """Return expressions that decode ``payload_col`` when assigned to ``output_col`` in order.

    The last is a struct of the ten event fields and ``malformed``. A single typed parse handles
    nearly every payload. The rest fall back to an all-string parse, which distinguishes type
    mismatches from invalid JSON and NaN from "NaN", and keeps numbers in string fields verbatim.
    """
    raw = col(payload_col).cast("string")
    text = decode_json_text(payload_col)
    fields = col(output_col)
    schema = build_schema(PAYLOAD, corrupt=StringType())
    # If the only closing brace comes last, there is no trailing content, so skip the envelope.
    is_flat = octet_length(substring_index(raw, "}", 1)) + 1 == octet_length(raw)
    typed = when(is_flat, from_json(text, schema, _READ_OPTIONS)).otherwise(
        parse_json_object(text, schema)
    )
    needs_reparse = (
        isnull(fields) | isnotnull(fields.corrupt) | _has_non_finite(fields.getField)
    )
    needs_reparse = reduce(
        or_,
        [_may_be_coerced_number(fields[field]) for field in _STRING_FIELDS],
        needs_reparse,
    )
    event = struct(
        *[fields[attribute].alias(attribute) for attribute in EVENT_ATTRIBUTES.names],
        parse_timestamp(fields.timestamp).alias("event_time"),
        isnotnull(fields.corrupt).alias("malformed"),
    )
    return typed, when(needs_reparse, _parse_permissive(text)).otherwise(fields), event


def to_event_json() -> Column:
    """Serialise event columns to strict JSON, omitting nulls and quoting NaN and infinities."""
    fields = struct(*EVENT_ATTRIBUTES.names, col("event_time").alias("timestamp"))
    return to_json(fields, _WRITE_OPTIONS)


def to_event_payload() -> Column:
    """Serialise event columns to the producer wire format, with NaN and infinities unquoted."""
    unquoted = regexp_replace(to_event_json(), _QUOTED_DOUBLE_PATTERN, "$1$2")
    return (
        when(_has_non_finite(col), unquoted).otherwise(to_event_json()).cast("binary")
    )


def _has_non_finite(get_field: Callable[[str], Column]) -> Column:
    return reduce(or_, [~is_finite(get_field(name)) for name in _DOUBLE_FIELDS])


def _may_be_coerced_number(value: Column) -> Column:
    """Check whether Spark may have coerced this string from a float, -0, NaN or infinity."""
    is_float = value.contains(".") & value.rlike(r"^-?\d+\.")
    return is_float | value.startswith('"') | (value == "0")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _parse_permissive(text: Column) -> Column:
    """Parse as many payload fields as possible, recording the first error in ``corrupt``."""
    raw_fields = parse_json_object(
        text, build_schema(**dict.fromkeys(PAYLOAD.names, StringType()))
    )
    prefixed_types = {f" {name}": StringType() for name in EVENT_ATTRIBUTES.names}
    prefixed_fields = parse_json_object(
        prefix_json_strings(text), build_schema(**prefixed_types)
    )
    quoted_json = regexp_replace(text, _NUMBER_IN_STRING_FIELD_PATTERN, '$1"$2"')
    verbatim_fields = from_json(
        quoted_json, build_schema(**dict.fromkeys(_STRING_FIELDS, StringType()))
    )

    def resolve_fields(parsed: Column) -> Column:
        fields = {name: parsed.as_sent[name] for name in PAYLOAD.names}
        error = when(isnull(parsed.as_sent), "not a JSON object")
        for name in _STRING_FIELDS:
            is_number = json_type(parsed.marked[f" {name}"]) == "number"
            fields[name] = coalesce(when(is_number, parsed.spelt[name]), fields[name])
        for name, dtype in _NUMERIC_FIELD_TYPES.items():
            value = parsed.marked[f" {name}"]
            # Spark adds quotes when it reads an unquoted NaN or infinity as a string.
            number = btrim(value, lit('"')).try_cast(dtype)
            fields[name] = when(json_type(value) == "number", number)
            error = error.when(
                value.isNotNull() & fields[name].isNull(), f"wrong type of {name}"
            )
        return struct(
            *[fields[name].alias(name) for name in fields], error.alias("corrupt")
        )

    parse_results = struct(
        raw_fields.alias("as_sent"),
        prefixed_fields.alias("marked"),
        verbatim_fields.alias("spelt"),
    )
    return _evaluate_once(parse_results, resolve_fields)
