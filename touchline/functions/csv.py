"""Column expressions for parsing CSV lines whose schema varies between files.

Spark's CSV source maps columns by position, uses one schema per scan, and silently repairs malformed
quoting. A delivery mixes schemas and its malformed lines must be reported, so lines are split here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_NEXT_FIELD = r'\G,("(?:[^"]++|"")*+"|(?!")[^,]*+)'
_NEXT_STRICT_FIELD = r'\G,("(?:[^"]++|"")*+"|[^,"]*+)'
_INTEGER = r"\A[+-]?\d+\z"
_WHOLE_NUMBER = r"\A([+-]?\d+)(?:\.0+)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, preserving quotes. Splitting stops at a malformed quote."""
    return regexp_extract_all(concat(lit(","), line), lit(_NEXT_FIELD), 1)


def split_fields_strict(record: Column) -> Column:
    """Split like ``split_fields``, but also treat a quote inside an unquoted field as malformed."""
    fields = regexp_extract_all(concat(lit(","), record), lit(_NEXT_STRICT_FIELD), 1)
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def is_well_quoted(line: Column, fields: Column) -> Column:
    """Check whether splitting consumed the whole line, meaning every quoted field was closed correctly."""
    return concat_ws(",", fields) == line


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape it. Empty fields, quoted or not, become null."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_integer(text: Column, sql_type: str) -> Column:
    """Parse optionally signed digits as ``sql_type``, returning null for other input or on overflow."""
    return when(text.rlike(_INTEGER), text.try_cast(sql_type))


def parse_whole_number(text: Column, sql_type: str) -> Column:
    """Parse like ``parse_integer``, but allow a zero fraction (``3.0``), which tools write for columns with nulls."""
    return regexp_extract(text, _WHOLE_NUMBER, 1).try_cast(sql_type)


def format_quoted_line(values: Column) -> Column:
    """Format a string array as a CSV line with every field quoted. Nulls become empty fields."""
    escaped = transform(values, lambda value: replace(value, lit('"'), lit('""')))
    return concat(lit('"'), array_join(escaped, '","', ""), lit('"\n'))
