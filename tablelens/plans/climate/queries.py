"""Climate analysis queries over the datasets in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tablelens.functions.randomness import DEFAULT_SEED
from tablelens.ml.encoding import OneHotEncoding, TargetEncoding
from tablelens.operators import aggregates, distributions, outliers, profiling
from tablelens.operators.geometry import with_centroid
from tablelens.operators.ranking import head_and_tail
from tablelens.operators.sampling import sample_rows, with_split
from tablelens.plans.climate import reports
from tablelens.plans.climate.observations import (
    EVENTS,
    IMPACT,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    PRECIPITATION,
    TEMPERATURE,
    YIELD,
    clean_observations,
    compute_impact_bounds,
    with_continent,
    with_geography,
    normalize_country_names,
)
from tablelens.sources.datasets import COUNTRY_SHAPES, CROP_CLIMATE
from tablelens.sources.inputs import Input
from tablelens.sources.store import Store
from tablelens.sources.tables import load


def _load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, CROP_CLIMATE)


def _load_clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_observations(_load_observations(spark, data_dir))


def _load_country_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, COUNTRY_SHAPES)


def _get_inputs(data_dir: str) -> tuple[Input, Input]:
    return Input(CROP_CLIMATE.path_in(data_dir)), Input(
        COUNTRY_SHAPES.path_in(data_dir)
    )


def climate_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first and last five raw observations."""
    return head_and_tail(_load_observations(spark, data_dir), "row_id")


def climate_random_sample(
    spark: SparkSession, data_dir: str, size: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a random sample of raw observations for inspection."""
    return sample_rows(_load_observations(spark, data_dir), "row_id", size, seed)


def climate_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for every numeric column."""
    return profiling.describe(
        _load_clean_observations(spark, data_dir), NUMERIC_COLUMNS
    )


def climate_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the year, country, region, crop and strategy columns."""
    columns = ["crop_year", "country", "region", "crop_type", "adaptation_strategies"]
    return aggregates.value_counts(
        normalize_country_names(_load_observations(spark, data_dir)), columns
    )


def country_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of each country's shape, used as its location."""
    return with_centroid(_load_country_shapes(spark, data_dir))


def climate_geo_enrich(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the observations enriched with continent and coordinates, and return each row's geographic columns."""
    enriched = with_geography(
        normalize_country_names(_load_observations(spark, data_dir)),
        _load_country_shapes(spark, data_dir),
    )
    stored = Store(spark, output).write("observations", enriched)
    return stored.select("row_id", "country", "continent", "latitude", "longitude")


def latitude_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries into latitude bands to find those that may have similar climates."""
    return reports.latitude_bands(
        normalize_country_names(_load_observations(spark, data_dir)),
        _load_country_shapes(spark, data_dir),
    )


def crops_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count the distinct crops grown in each country."""
    by_country = (
        normalize_country_names(_load_observations(spark, data_dir))
        .filter(isnotnull("country"))
        .groupBy("country")
    )
    crops = aggregates.sorted_distinct("crop_type")
    return by_country.agg(crops.alias("crops"), F.size(crops).alias("crop_count"))


def strategy_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations by continent and adaptation strategy."""
    enriched = with_continent(
        normalize_country_names(_load_observations(spark, data_dir)),
        _load_country_shapes(spark, data_dir),
    )
    enriched = enriched.withColumnRenamed("adaptation_strategies", "strategy")
    return aggregates.crosstab(enriched, "continent", "strategy").drop("share")


def climate_first_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's mean temperature and precipitation between the dataset's first and last year."""
    measures = {"temperature": TEMPERATURE, "precipitation": PRECIPITATION}
    means = aggregates.compare_first_last_period(
        _load_clean_observations(spark, data_dir), "country", "crop_year", measures
    )
    return means.withColumnsRenamed(
        {"first_period": "first_year", "last_period": "last_year"}
    )


def region_emission_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all regions by mean CO2 emissions."""
    return reports.rank_regions_by_emissions(_load_clean_observations(spark, data_dir))


def climate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations globally and within groups of countries at similar latitudes."""
    return reports.correlations_by_scope(
        with_geography(
            _load_clean_observations(spark, data_dir),
            _load_country_shapes(spark, data_dir),
        )
    )


def climate_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List IQR outliers in temperature, precipitation, extreme event count and economic impact."""
    return outliers.list_outliers(
        _load_clean_observations(spark, data_dir),
        "row_id",
        [TEMPERATURE, PRECIPITATION, EVENTS, IMPACT],
    )


def high_impact_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag observations whose economic impact exceeds the upper IQR fence."""
    observations = _load_clean_observations(spark, data_dir)
    bounds = compute_impact_bounds(observations)
    flags = {"upper_fence": bounds.upper_fence, "high_impact": bounds.is_high("impact")}
    return observations.select("row_id", col(IMPACT).alias("impact")).withColumns(flags)


def impact_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether impact outliers are concentrated in a few countries or years."""
    return reports.summarize_outlier_coverage(_load_clean_observations(spark, data_dir))


def impact_outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare summary statistics of impact outliers with those of all observations."""
    return reports.profile_outliers(_load_clean_observations(spark, data_dir))


def impact_outlier_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the economic impact outliers."""
    return reports.outlier_correlations(
        _load_clean_observations(spark, data_dir), _load_country_shapes(spark, data_dir)
    )


def climate_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for every measure."""
    return outliers.column_box_stats(
        _load_clean_observations(spark, data_dir), MEASURE_COLUMNS
    )


def climate_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of crop yield (30 bins) and economic impact (50 bins)."""
    return distributions.histograms(
        _load_clean_observations(spark, data_dir), {YIELD: 30, IMPACT: 50}
    )


def climate_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates to overlay on the yield and impact histograms."""
    return distributions.kernel_density(
        _load_clean_observations(spark, data_dir), [YIELD, IMPACT]
    )


def impact_predictor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for two baseline predictors of economic impact."""
    return reports.evaluate_baselines(_load_clean_observations(spark, data_dir))
