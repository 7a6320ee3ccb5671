"""Strict parsing of CSV text stored in a column.

Spark's CSV reader tolerates malformed quoting and applies one header to all files. Neither suits
delivered files: each has its own header, and malformed records must be detected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StringType

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_END_PATTERN = r"\r?\n"
_INTEGER_PATTERN = r"\A[0-9]++\z"
_DECIMAL_PATTERN = r"\A[0-9]++(?:\.[0-9]++)?\z"


def split_lines(text: Column) -> Column:
    """Split text into lines, dropping the LF or CRLF line endings."""
    return split(text, _LINE_END_PATTERN)


def extract_header_line(text: Column) -> Column:
    """Return the first line, stripping the byte order mark (BOM) that some editors add."""
    return regexp_replace(split(text, _LINE_END_PATTERN, 2)[0], r"\A\x{FEFF}", "")


def _unquote(field: Column) -> Column:
    content = substr(field, lit(2), length(field) - 2)
    unquoted = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    terminated = concat(line, lit(","))
    has_valid_quoting = terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z")
    fields = regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, transform(fields, _unquote)
    )


def cast_field(field: Column, data_type: DataType) -> Column:
    """Cast a field. Empty fields and numbers not in plain unsigned notation become null."""
    if isinstance(data_type, StringType):
        return when(field != "", field)
    pattern = (
        _DECIMAL_PATTERN if isinstance(data_type, DoubleType) else _INTEGER_PATTERN
    )
    return when(field.rlike(pattern), field.try_cast(data_type))
