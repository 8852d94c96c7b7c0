"""Cleaning and geographic enrichment of climate observations."""

from pyspark.sql import DataFrame

from tablelens.functions.columns import replace_values
from tablelens.operators.geometry import with_centroid
from tablelens.operators.joins import join_lookup
from tablelens.operators.outliers import IqrBounds, compute_iqr_bounds
from tablelens.operators.profiling import nullify_non_finite

TEMPERATURE = "average_temperature_c"
PRECIPITATION = "total_precipitation_mm"
EMISSIONS = "co2_emissions_mt"
YIELD = "crop_yield_mt_per_ha"
EVENTS = "extreme_weather_events"
IRRIGATION = "irrigation_access_pct"
PESTICIDE = "pesticide_use_kg_per_ha"
FERTILIZER = "fertilizer_use_kg_per_ha"
SOIL_HEALTH = "soil_health_index"
IMPACT = "economic_impact_million_usd"

CONDITION_COLUMNS = (
    TEMPERATURE,
    PRECIPITATION,
    EMISSIONS,
    YIELD,
    EVENTS,
    IRRIGATION,
    PESTICIDE,
    FERTILIZER,
    SOIL_HEALTH,
)
MEASURE_COLUMNS = (*CONDITION_COLUMNS, IMPACT)
NUMERIC_COLUMNS = ("crop_year", *MEASURE_COLUMNS)
COORDINATES = ("latitude", "longitude")

# Country names that differ between the observations and the country shapes table.
COUNTRY_NAME_MAPPING = {"USA": "United States of America"}


def normalize_country_names(observations: DataFrame) -> DataFrame:
    return observations.withColumn(
        "country", replace_values("country", COUNTRY_NAME_MAPPING)
    )


def clean_observations(observations: DataFrame) -> DataFrame:
    """Normalize country names and replace non-finite values with null."""
    return nullify_non_finite(normalize_country_names(observations))


def with_geography(observations: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add each country's ``continent``, ``latitude`` and ``longitude``; unmatched countries get nulls."""
    return join_lookup(
        observations,
        with_centroid(shapes).withColumnRenamed("admin_name", "country"),
        ["country"],
    )


def with_continent(observations: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add only the ``continent`` column, which avoids reading the polygon geometry."""
    return join_lookup(
        observations,
        shapes.selectExpr("admin_name AS country", "continent"),
        ["country"],
    )


def compute_impact_bounds(observations: DataFrame) -> IqrBounds:
    return compute_iqr_bounds(observations, [IMPACT])[IMPACT]
