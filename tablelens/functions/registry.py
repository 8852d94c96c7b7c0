"""The library's scalar functions as SQL UDFs.

They are defined in SQL, so Spark inlines them into the calling query: filters on them are pushed
down, they take part in whole-stage codegen, and no Python worker is started.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tablelens.functions.dates import SEASONS
from tablelens.functions.parsing import (
    DECIMAL_PATTERN,
    FIRST_YEAR,
    INTEGER,
    LAST_YEAR,
    DATE_PATTERN,
)

MAX_ROUND_SCALE = 10


@dataclass(frozen=True)
class SqlFunction:
    """A SQL UDF definition. ``purpose`` is the comment shown by ``DESCRIBE FUNCTION EXTENDED``."""

    signature: str
    purpose: str
    body: str


def _build_rounding_sql(function: str) -> str:
    """Build a CASE with one branch per scale, as Spark requires a constant scale. The optimizer prunes the rest."""
    pre_rounded = f"{function}(value, {MAX_ROUND_SCALE})"
    branches = " ".join(
        f"WHEN {places} THEN {function}({pre_rounded}, {places})" for places in range(7)
    )
    return f"CASE places {branches} ELSE raise_error('places must be from 0 to 6') END"


GENERAL_FUNCTIONS = (
    SqlFunction(
        "finite(value DOUBLE) RETURNS DOUBLE",
        "The value, or null if it is NaN or infinite.",
        "CASE WHEN abs(value) < double('inf') THEN value END",
    ),
    SqlFunction(
        "round_half_up(value DOUBLE, places INT) RETURNS DOUBLE",
        "Rounds halves away from zero, after removing summation noise.",
        _build_rounding_sql("round"),
    ),
    SqlFunction(
        "round_half_even(value DOUBLE, places INT) RETURNS DOUBLE",
        "Rounds halves to the even neighbour, after removing summation noise.",
        _build_rounding_sql("bround"),
    ),
    SqlFunction(
        "ratio_or_zero(numerator DOUBLE, denominator DOUBLE) RETURNS DOUBLE",
        "The quotient, or 0 where the denominator is 0 or either side is missing.",
        "coalesce(try_divide(numerator, denominator), 0)",
    ),
    SqlFunction(
        "parse_double(text STRING) RETURNS DOUBLE",
        "A finite ASCII decimal with optional sign, exponent and surrounding spaces, or else null.",
        f"CASE WHEN text RLIKE r'{DECIMAL_PATTERN}' AND abs(try_cast(text AS DOUBLE)) < double('inf') "
        "THEN try_cast(text AS DOUBLE) END",
    ),
    SqlFunction(
        "parse_integer(text STRING) RETURNS BIGINT",
        "Optionally signed ASCII digits that fit 64 bits, or else null.",
        f"CASE WHEN text RLIKE r'{INTEGER}' THEN try_cast(text AS BIGINT) END",
    ),
    SqlFunction(
        "parse_date(text STRING) RETURNS DATE",
        "A real day written as year-month-day, or else null.",
        f"CASE WHEN text RLIKE r'{DATE_PATTERN}' "
        f"AND year(try_cast(text AS DATE)) BETWEEN {FIRST_YEAR} AND {LAST_YEAR} THEN try_cast(text AS DATE) END",
    ),
    SqlFunction(
        "season_of(day DATE) RETURNS STRING",
        "The northern meteorological season; Winter for a missing date.",
        f"array{SEASONS}[coalesce(int(month(day) % 12 DIV 3), 0)]",
    ),
)


def register_functions(
    spark: SparkSession, functions: Iterable[SqlFunction] = GENERAL_FUNCTIONS
) -> None:
    """Register the functions as temporary SQL UDFs in the session. Each may call those registered before it."""
    for function in functions:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {function.signature} "
            f"COMMENT '{function.purpose}' RETURN {function.body}"
        )
