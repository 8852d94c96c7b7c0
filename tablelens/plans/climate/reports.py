"""Reports that combine multiple operators over cleaned climate observations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    regr_slope,
    struct,
    when,
    zeroifnull,
)

from tablelens.functions.columns import all_not_null, alias_all, number
from tablelens.functions.numbers import right_closed_bin, round_half_even
from tablelens.ml.metrics import regression_metrics
from tablelens.operators.aggregates import sorted_distinct, sum_or_zero, explode_cohorts
from tablelens.operators.correlation import correlations
from tablelens.operators.joins import join_lookup, union_with_source
from tablelens.operators.profiling import describe, is_non_constant
from tablelens.operators.ranking import with_global_row_number
from tablelens.plans.climate.observations import (
    COORDINATES,
    EMISSIONS,
    EVENTS,
    IMPACT,
    IRRIGATION,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    PESTICIDE,
    PRECIPITATION,
    TEMPERATURE,
    YIELD,
    compute_impact_bounds,
    with_geography,
)
from tablelens.runtime import map_concurrently, materialize
from tablelens.sources.tables import create_literal_df

# Aggregations in the trend report: dimension -> statistic -> measures.
TREND_AGGREGATIONS = {
    "crop_year": {
        "mean": (TEMPERATURE, PRECIPITATION, EMISSIONS, PESTICIDE),
        "sum": (EVENTS,),
    },
    "country": {
        "mean": (TEMPERATURE, EMISSIONS, IRRIGATION, IMPACT),
        "sum": (EVENTS, YIELD),
    },
    "crop_type": {"sum": (YIELD,)},
    "continent": {"count": ("rows",)},
}

# Countries that share a 10-degree and a 40-degree latitude band, respectively.
NORTHERN_COUNTRY_GROUPS = {
    "two_countries": ("Russia", "Canada"),
    "four_countries": ("China", "France", "Canada", "Russia"),
}


def _aggregate_trend(measure: str, statistic: str) -> Column:
    if statistic == "count":
        return count("*").cast("double")
    if statistic == "sum":
        return sum_or_zero(measure)
    return round_half_even(avg(measure), 2) if measure == EMISSIONS else avg(measure)


def compute_trends(observations: DataFrame) -> DataFrame:
    """Compute `TREND_AGGREGATIONS` in one scan, plus the minimum and maximum yearly totals of extreme events."""

    def build_report_row(
        dimension: str, item: Column, measure: str, statistic: str, value: Column
    ) -> Column:
        labels = {
            "dimension": lit(dimension),
            "item": item,
            "measure": lit(measure),
            "statistic": lit(statistic),
        }
        return struct(*alias_all(labels), value.alias("value"))

    report_rows = [
        build_report_row(
            dimension,
            col(dimension).cast("string"),
            measure,
            statistic,
            _aggregate_trend(measure, statistic),
        )
        for dimension, statistics in TREND_AGGREGATIONS.items()
        for statistic, measures in statistics.items()
        for measure in measures
    ]
    grouped = observations.groupingSets(
        [[dimension] for dimension in TREND_AGGREGATIONS], *TREND_AGGREGATIONS
    )
    report = grouped.agg(array(*report_rows).alias("lines")).select(inline("lines"))
    report = materialize(report.filter(isnotnull("item")))

    yearly_events = report.filter(
        (col("dimension") == "crop_year") & (col("measure") == EVENTS)
    )
    min_max_exprs = {"min": F.min("value"), "max": F.max("value")}
    min_max_rows = [
        build_report_row("year_extremes", lit(name), EVENTS, "sum", value)
        for name, value in min_max_exprs.items()
    ]
    return report.unionByName(
        yearly_events.agg(array(*min_max_rows).alias("lines")).select(inline("lines"))
    )


def latitude_bands(
    observations: DataFrame, shapes: DataFrame, widths: Sequence[int] = (10, 40)
) -> DataFrame:
    """Return the countries and observation count for every latitude band, starting at the South Pole."""
    edges = {width: range(-90, 91, width) for width in widths}

    def assign_band(width: int) -> Column:
        lower_bound = (
            right_closed_bin("latitude", edges[width]) * width + edges[width][0]
        )
        return struct(lit(width).alias("band_width"), lower_bound.alias("band_low"))

    country_counts = with_geography(observations.groupBy("country").count(), shapes)
    country_bands = country_counts.select(
        "country", "count", inline(array(*map(assign_band, widths)))
    ).dropna()
    all_bands = [
        (width, lower_bound) for width in widths for lower_bound in edges[width][:-1]
    ]
    placeholder_bands = create_literal_df(
        observations.sparkSession, all_bands, "band_width int, band_low int"
    )
    return (
        country_bands.unionByName(placeholder_bands, allowMissingColumns=True)
        .groupBy(
            "band_width",
            "band_low",
            (col("band_low") + col("band_width")).alias("band_high"),
        )
        .agg(
            sorted_distinct("country").alias("countries"),
            zeroifnull(F.sum("count")).alias("n_rows"),
        )
    )


def rank_regions_by_emissions(observations: DataFrame) -> DataFrame:
    """Rank all (country, region) pairs by mean CO2 emissions in ascending order."""
    group_keys = ["country", "region"]
    by_region = observations.filter(all_not_null(*group_keys)).groupBy(*group_keys)
    means = by_region.agg(round_half_even(avg(EMISSIONS), 2).alias("mean_co2"))
    return with_global_row_number(means, [asc_nulls_last("mean_co2"), *group_keys])


def correlations_by_scope(enriched: DataFrame) -> DataFrame:
    """Compute rounded correlations of the measures and coordinates, overall and per northern country group."""
    scopes = {"all": lit(True)} | {
        name: col("country").isin(*group)
        for name, group in NORTHERN_COUNTRY_GROUPS.items()
    }
    matrices = correlations(
        explode_cohorts(enriched, scopes, "scope"),
        [*MEASURE_COLUMNS, *COORDINATES],
        "scope",
        list(scopes),
    )
    return matrices.withColumn("correlation", round_half_even("correlation", 2))


def summarize_outlier_coverage(observations: DataFrame) -> DataFrame:
    """Count impact outliers and the distinct countries and years they occur in, alongside the overall totals."""
    count_exprs = {
        "rows": count("*"),
        "outliers": count_if(compute_impact_bounds(observations).is_outlier(IMPACT)),
    }
    summary_exprs = {
        "total_rows": zeroifnull(F.sum("rows")),
        "outlier_rows": zeroifnull(F.sum("outliers")),
        "outlier_pct": F.sum("outliers") * 100.0 / F.sum("rows"),
    }
    for name, column in (("countries", "country"), ("years", "crop_year")):
        # Wrap the column in a struct so that count_distinct counts null as a value.
        summary_exprs[f"total_{name}"] = count_distinct(struct(column))
        summary_exprs[f"outlier_{name}"] = count_distinct(
            when(col("outliers") > 0, struct(column))
        )
    return (
        observations.groupBy("country", "crop_year")
        .agg(*alias_all(count_exprs))
        .agg(*alias_all(summary_exprs))
    )


def profile_outliers(observations: DataFrame) -> DataFrame:
    """Compute each numeric column's statistics and correlation with impact, for impact outliers and for all rows."""
    cohorts = {
        "all": lit(True),
        "outliers": compute_impact_bounds(observations).is_outlier(IMPACT),
    }

    def describe_cohort(condition: Column) -> DataFrame:
        return describe(observations.filter(condition), NUMERIC_COLUMNS)

    cohort_stats = dict(
        zip(
            cohorts,
            map_concurrently(
                observations.sparkSession, describe_cohort, cohorts.values()
            ),
        )
    )
    cohort_rows = explode_cohorts(observations, cohorts)
    pairs = correlations(
        cohort_rows, NUMERIC_COLUMNS, "cohort", list(cohorts), involving=IMPACT
    )
    impact_correlations = pairs.filter(col("column_b") == IMPACT)
    impact_correlations = impact_correlations.selectExpr(
        "cohort", "column_a AS column_name", "correlation AS impact_correlation"
    )
    return union_with_source(cohort_stats, "cohort").join(
        impact_correlations, ["cohort", "column_name"]
    )


def outlier_correlations(observations: DataFrame, shapes: DataFrame) -> DataFrame:
    """Correlate year, measures and coordinates for impact outliers, filtering before the geography join."""
    outliers = observations.filter(
        compute_impact_bounds(observations).is_outlier(IMPACT)
    )
    return correlations(
        with_geography(outliers, shapes), [*NUMERIC_COLUMNS, *COORDINATES]
    )


def evaluate_baselines(observations: DataFrame) -> DataFrame:
    """Evaluate two baseline predictors of impact: the per-crop mean and a linear regression on yield."""
    complete_rows = observations.select("crop_type", YIELD, IMPACT).dropna()
    slope = when(is_non_constant(YIELD), regr_slope(IMPACT, YIELD)).otherwise(0.0)
    slope, mean_yield, mean_impact = map(
        number, complete_rows.agg(slope, avg(YIELD), avg(IMPACT)).first()
    )
    predictions = join_lookup(
        complete_rows,
        complete_rows.groupBy("crop_type").agg(avg(IMPACT).alias("crop_mean")),
        ["crop_type"],
    )
    predictions = predictions.withColumn(
        "yield_line", mean_impact + slope * (col(YIELD) - mean_yield)
    )
    return regression_metrics(
        predictions, IMPACT, {"crop_mean": "crop_mean", "yield_line": "yield_line"}
    )
