"""Encoding and parsing of individual RFC 4180 CSV records.

Spark's `from_csv` repairs stray and unclosed quotes, so it cannot distinguish malformed records from valid ones.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

# A quoted or unquoted field. Possessive quantifiers match in linear time and constant stack space at any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def _quote(value: Column) -> Column:
    text = coalesce(value.cast("string"), lit(""))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    needs_quoting = (
        text.contains(",")
        | text.contains('"')
        | text.contains("\r")
        | text.contains("\n")
    )
    return when(needs_quoting, quoted).otherwise(text)


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unquoted).otherwise(field)
    )


def csv_record(*values: Column) -> Column:
    """Encode values as a CSV record with minimal quoting and no line terminator. Nulls become empty fields."""
    return concat_ws(",", *map(_quote, values))


def csv_fields(record: Column, num_fields: int) -> Column:
    """Parse a CSV record into an array, with empty fields as null.

    Return null unless the record has exactly `num_fields` well-formed fields.
    """
    is_valid = record.rlike(r"\A" + ",".join([_FIELD_PATTERN] * num_fields) + r"\z")
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(is_valid, transform(fields, _unquote))


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line can start a multiline record: complete fields, then an unclosed quoted field."""
    return line.rlike(rf'\A(?:{_FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z')


def begins_inside_quotes(line: Column) -> Column:
    """Check whether a line can end a multiline record: the rest of a quoted field, then complete fields."""
    return line.rlike(rf'\A(?:[^"]++|"")*+"(?:,{_FIELD_PATTERN})*+\r?\z')
