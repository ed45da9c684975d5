"""Regex-based CSV record parsing and field type validation.

`from_csv` repairs stray quotes and pads short records, which would hide the malformed records
that ingestion and quarantine checks need to detect.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers never backtrack, so fields of any length match in linear time.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}'
)
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def split_record(record: Column) -> Column:
    """Return the unquoted fields, with empty ones as null, or null on a stray or unclosed quote."""
    return F.transform(quoted_fields(record, allow_stray_quotes=False), unquote)


def quoted_fields(record: Column, allow_stray_quotes: bool) -> Column:
    """Split a record into raw fields with quotes preserved, or return null if it is malformed.

    A stray quote is a quote inside an unquoted field.
    """
    unquoted_pattern = '(?!")[^,]*+' if allow_stray_quotes else '[^",]*+'
    field_pattern = f'(?:"{_QUOTED_CONTENT_PATTERN}"|{unquoted_pattern})'
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({field_pattern}),"), 1
    )
    is_valid = _full_match(record, f"{field_pattern}(?:,{field_pattern})*+")
    return F.when(~record.contains('"'), F.split(record, ",")).when(is_valid, fields)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes; return null if it is empty."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Check whether a quoted field is still open at the end of the line."""
    pattern = _UNCLOSED_QUOTE_PATTERN
    if starts_inside:
        pattern = f'{_QUOTED_CONTENT_PATTERN}(?:"[^,]*+,{pattern})?'
    return F.when(line.contains('"'), _full_match(line, pattern)).otherwise(
        starts_inside
    )


def is_int(field: Column) -> Column:
    """Check whether the field is a 32-bit integer: digits with an optional minus sign."""
    return _full_match(field, "-?[0-9]++") & field.try_cast("int").isNotNull()


def is_number(field: Column, max_digits: int | None = None) -> Column:
    """Check whether the field is a plain decimal with at most `max_digits` integer digits."""
    return _full_match(field, rf"-?[0-9]{{1,{max_digits or ''}}}+(?:\.[0-9]++)?")


def is_timestamp(field: Column) -> Column:
    """Check whether the field is a valid timestamp in 'yyyy-MM-dd HH:mm:ss' format."""
    return (
        _full_match(field, _TIMESTAMP_PATTERN)
        & field.try_cast("timestamp_ntz").isNotNull()
    )


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
