"""Date expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds, when

from tablelens.functions.columns import ColumnOrName

SEASONS = ("Winter", "Spring", "Summer", "Autumn")
SECONDS_PER_DAY = 86_400


def season_of(date: ColumnOrName, when_missing: str | None = "Winter") -> Column:
    """Return the Northern Hemisphere meteorological season of a date: Spring is March to May, and so on."""
    month = F.month(date)
    return (
        when(month.between(3, 5), "Spring")
        .when(month.between(6, 8), "Summer")
        .when(month.between(9, 11), "Autumn")
        .when(month.isNotNull(), "Winter")
        .otherwise(when_missing)
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
