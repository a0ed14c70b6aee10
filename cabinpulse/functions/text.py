"""Text cleaning, tokenization and display formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    replace,
    substr,
    substring,
    upper,
)

UNKNOWN = "Unknown"

# A word token is a maximal run of Unicode letters and numbers.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Unicode whitespace (highest code point U+3000) and the separator control characters U+001C to U+001F.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def clean_text(text: Column | str) -> Column:
    """Trim leading and trailing whitespace and replace each line feed with a space."""
    return replace(btrim(text, lit(_WHITESPACE)), lit("\n"), lit(" "))


def word_tokens(text: Column | str) -> Column:
    """Tokenize text into words, preserving order, duplicates and case."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def has_text(text: Column | str) -> Column:
    """Check whether the text is neither null nor empty. The result is never null."""
    return coalesce(octet_length(text) > 0, lit(False))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def or_unknown(name: Column | str) -> Column:
    """Replace a null or empty name with 'Unknown'."""
    return coalesce(empty_to_null(name), lit(UNKNOWN))


def display_label(label: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest, without trimming."""
    return concat(upper(substring(label, 1, 1)), lower(substr(label, lit(2))))
