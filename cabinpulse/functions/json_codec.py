"""Strict JSON decoding and lossless JSON encoding."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    isnan,
    lit,
    raise_error,
    schema_of_variant,
    struct,
    to_json,
    transform,
    transform_values,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from cabinpulse.functions.times import parse_time

OK = "ok"
BAD_JSON = "bad_json"
BAD_ID = "bad_id"
BAD_TIME = "bad_time"

# Read the ID as a variant, because only its JSON type distinguishes 7 from "7" and 7.0.
_MESSAGE_SCHEMA = (
    "id: variant, event_time: string, airline: string, text: string, sentiment: string"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _evaluate_once(value: Column, transform_fn: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `transform_fn`. Spark would otherwise inline it at every reference."""
    return transform(array(value), transform_fn)[0]


def parse_json_object(text: Column | str, fields_ddl: str) -> Column:
    """Parse one complete JSON object into a struct of `fields_ddl`, returning null for any other input.

    On its own, `from_json` ignores trailing content and returns partial results for malformed input. To detect
    both, the text is wrapped in a JSON array and followed by a sentinel holding its checksum. The sentinel is
    parsed as the second element only if the text is a single, complete value.
    """
    checksum = xxhash64(text).cast("string")
    wrapped_json = concat(
        lit('{"items":['), text, lit(',{"_end":'), checksum, lit("}]}")
    )
    schema = f"items array<struct<{fields_ddl}, _end: string>>, corrupt string"

    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = parsed["corrupt"].isNull() & (get(items, 1)["_end"] == checksum)
        return when(is_valid, get(items, 0))

    return _evaluate_once(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), unwrap)


def decode_message(value: Column, strict: bool = False) -> Column:
    """Decode a comment message payload into a struct of `verdict` and the five comment fields.

    `verdict` is the validation status: the first of 'bad_json', 'bad_id' and 'bad_time' that applies, else 'ok'.
    Fields are decoded independently and are null if missing or invalid. With `strict`, malformed JSON or an
    invalid timestamp fails the job.
    """

    def validate_message(message: Column, event_time: Column) -> Column:
        integer_id = when(
            schema_of_variant(message["id"]) == "BIGINT", message["id"].try_cast("long")
        )
        has_invalid_time = message["event_time"].isNotNull() & event_time.isNull()
        status = (
            when(message.isNull(), BAD_JSON)
            .when(integer_id.isNull(), BAD_ID)
            .when(has_invalid_time, BAD_TIME)
            .otherwise(OK)
        )
        if strict:
            status = (
                when(
                    message.isNull(),
                    raise_error(f"{BAD_JSON}: a message is not a UTF-8 JSON object"),
                )
                .when(
                    has_invalid_time,
                    raise_error(concat(lit(f"{BAD_TIME}: "), message["event_time"])),
                )
                .otherwise(status)
            )
        return struct(
            status.alias("verdict"),
            integer_id.alias("id"),
            event_time.alias("event_time"),
            *[message[name].alias(name) for name in ("airline", "text", "sentiment")],
        )

    def decode(message: Column) -> Column:
        return _evaluate_once(
            parse_time(message["event_time"]),
            lambda time: validate_message(message, time),
        )

    text = try_validate_utf8(value.cast("string"))
    return _evaluate_once(parse_json_object(text, _MESSAGE_SCHEMA), decode)


def _nan_to_null(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, FloatType | DoubleType):
        return when(~isnan(value), value)
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: _nan_to_null(item, data_type.elementType))
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda _, item: _nan_to_null(item, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _nan_to_null(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return value


def encode_json(schema: StructType) -> Column:
    """Serialize the columns in `schema` as a JSON object, writing nulls and NaNs as explicit nulls."""
    row = struct(*["`" + name.replace("`", "``") + "`" for name in schema.names])
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timeZone": "UTC",
    }
    return to_json(_nan_to_null(row, schema), options)
