"""Column expressions for decoding and splitting raw text lines.

Spark's text source does not validate encoding, so a "raw line" here is a string column that may
contain arbitrary bytes.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat,
    decode,
    is_valid_utf8,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    url_decode,
    when,
)

from macadam.functions import ColumnOrName, as_column


def _decode_latin1(raw_line: ColumnOrName) -> Column:
    return decode(as_column(raw_line).cast("binary"), "ISO-8859-1")


def decode_line(raw_line: ColumnOrName) -> Column:
    """Decode a raw line as UTF-8, falling back to Latin-1 if it is not valid UTF-8."""
    raw_line = as_column(raw_line)
    return when(is_valid_utf8(raw_line), raw_line).otherwise(_decode_latin1(raw_line))


def decode_uri(path: ColumnOrName) -> Column:
    """Percent-decode a path from Spark's file metadata, preserving literal plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def has_non_ascii(raw_line: ColumnOrName) -> Column:
    """Check whether a raw line contains a byte above 127."""
    return _decode_latin1(raw_line).rlike(r"[\x80-\xff]")


def split_csv_fields(line: ColumnOrName, separator: str) -> Column:
    """Split on each ``separator`` outside double quotes and strip each field's enclosing quotes.

    Nearly all lines quote either all fields or none and have no embedded separators. These use a
    plain split, which is several times faster than the regex fallback.
    """
    line = as_column(line)
    escaped_sep = re.escape(separator)
    unquoted = replace(line, lit('"'))
    requoted = replace(unquoted, lit(separator), lit(f'"{separator}"'))
    is_simple = (line == unquoted) | (line == concat(lit('"'), requoted, lit('"')))

    field_pattern = f'{escaped_sep}((?:[^{escaped_sep}"]++|"[^"]*+"?)*+)'
    raw_fields = regexp_extract_all(concat(lit(separator), line), lit(field_pattern))
    return when(is_simple, split(unquoted, escaped_sep)).otherwise(
        transform(raw_fields, _unquote)
    )


def _unquote(cell: Column) -> Column:
    return when(cell.like('"%"'), substring(cell, 2, length(cell) - 2)).otherwise(cell)


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def split_distinct(text: ColumnOrName, separator: str) -> Column:
    """Split a delimited string into an array of distinct, trimmed, non-empty values."""
    tokens = transform(split(text, re.escape(separator)), lambda token: trim(token))
    return array_distinct(array_remove(tokens, ""))
