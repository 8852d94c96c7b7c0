"""Strict parsing of numbers, booleans, dates and CSV records from strings. Malformed input becomes null.

Spark's built-in casts are too lenient for analysis: they parse ``1d`` as 1.0, ``2019`` as a
date and ``y`` as true. Each parser therefore validates the format before casting.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
    year,
)

from tablelens.functions.columns import ColumnOrName, as_column

INTEGER = r"^ *[+-]?[0-9]++ *\z"
DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# The full years within the nanosecond timestamp range, so that parsed dates can be converted to pandas.
FIRST_YEAR, LAST_YEAR = 1678, 2261

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
CSV_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
CSV_FIELD = rf'(?:"{CSV_QUOTED}"|[^,"]*+)'
CSV_RECORD = rf"^{CSV_FIELD}(?:,{CSV_FIELD})*+\z"

# The first and last lines of a multiline record, i.e. one with a line break inside a quoted field.
CSV_FIRST_LINE = rf'^(?:{CSV_FIELD},)*+"{CSV_QUOTED}\z'
CSV_LAST_LINE = rf'^{CSV_QUOTED}"(?:,{CSV_FIELD})*+\r?\z'


def parse_double(text: ColumnOrName) -> Column:
    """Parse a finite ASCII decimal with optional sign, exponent and surrounding spaces."""
    text = as_column(text)
    value = text.try_cast("double")
    # Use the cast only once in the condition, or Spark hoists it above the regex check. Failing casts are slow.
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an optionally signed ASCII integer that fits in ``data_type``."""
    text = as_column(text)
    return when(text.rlike(INTEGER), text.try_cast(data_type))


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    normalized = lower(trim(text))
    return when(normalized == "true", True).when(normalized == "false", False)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in year-month-day format, with or without zero padding."""
    text = as_column(text)
    date = text.try_cast("date")
    return when(
        text.rlike(DATE_PATTERN) & year(date).between(FIRST_YEAR, LAST_YEAR), date
    )


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as the given Spark type. Strings are returned unchanged."""
    if data_type in ("int", "bigint"):
        return parse_integer(text, data_type)
    parsers = {
        "string": as_column,
        "double": parse_double,
        "boolean": parse_boolean,
        "date": parse_date,
    }
    if data_type not in parsers:
        raise ValueError(f"text cannot be read as {data_type}")
    return parsers[data_type](text)


def split_csv_record(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed.

    Unlike ``from_csv``, this distinguishes missing fields from empty ones and does not
    repair stray quotes. Backslashes are not treated as escape characters.
    """
    line = as_column(line)

    def unquote(field: Column) -> Column:
        inner = substring(field, lit(2), length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(rf"({CSV_FIELD}),"), 1)
    has_no_quotes = ~line.contains('"')
    return when(has_no_quotes, split(line, ",")).when(
        line.rlike(CSV_RECORD), transform(raw_fields, unquote)
    )
