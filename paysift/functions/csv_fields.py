"""Strict CSV field splitting and type parsing.

Spark's CSV reader pads short lines, and its casts accept `NaN`, ` 12 ` or `1d` as numbers. Quarantining
bad records requires detecting these cases, so text is validated against a regex before it is cast.
Invalid text returns null and never raises an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysift.functions.numbers import finite_or_null

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_AND_COMMA_PATTERN = rf'({_QUOTED_FIELD_PATTERN}|(?!")[^,]*+),'
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
# yyyy/MM/dd HH:mm; 0000 is not a valid calendar year.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}/\d\d/\d\d \d\d:\d\d\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if a quoted field is not closed properly."""
    terminated = F.concat(line, F.lit(","))
    is_well_formed = terminated.rlike(rf"\A(?:{_FIELD_AND_COMMA_PATTERN})++\z")
    fields = F.regexp_extract_all(terminated, F.lit(_FIELD_AND_COMMA_PATTERN), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(is_well_formed, fields)


def unquote_field(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Return null for an empty field."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a finite double. A sign and exponent are allowed; thousands separators are not."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_minute(text: Column) -> Column:
    """Parse a valid timestamp in the exact format yyyy/MM/dd HH:mm as `timestamp_ntz`."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.replace(text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"),
    )
