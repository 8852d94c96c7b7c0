"""DuckDB SQL equivalents of the deterministic climate queries."""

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
)
from tablelens.plans.sql import (
    box_stats_sql,
    correlations_sql,
    describe_sql,
    flag_outliers_sql,
    finite_or_null,
    round_half_even_sql,
    histogram_sql,
    unpivot_sql,
)

_CLEANED = f"""(
    SELECT * REPLACE (
        CASE WHEN country = 'USA' THEN 'United States of America' ELSE country END AS country,
        {", ".join(f"{finite_or_null(measure)} AS {measure}" for measure in MEASURE_COLUMNS)})
    FROM crop_climate)"""

COUNTRY_CENTROIDS = """
    WITH rings AS (
        SELECT admin_name, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM country_shapes
    ), edges AS (
        SELECT admin_name, ring_no, ring.is_hole, unnest(ring.points) AS p,
               unnest(ring.points[2:] || ring.points[:1]) AS q
        FROM rings
    ), sums AS (
        SELECT admin_name, sum(p.x * q.y - q.x * p.y) / 2 AS area,
               sum((p.x + q.x) * (p.x * q.y - q.x * p.y)) / 6 AS x_moment,
               sum((p.y + q.y) * (p.x * q.y - q.x * p.y)) / 6 AS y_moment,
               sign(area) * (CASE WHEN is_hole THEN -1 ELSE 1 END) AS direction
        FROM edges GROUP BY admin_name, ring_no, is_hole
    ), centres AS (
        SELECT admin_name, sum(direction * y_moment) / sum(direction * area) AS latitude,
               sum(direction * x_moment) / sum(direction * area) AS longitude
        FROM sums GROUP BY admin_name HAVING sum(direction * area) >= 1e-9
    )
    SELECT admin_name, continent, latitude, longitude FROM country_shapes LEFT JOIN centres USING (admin_name)"""

_GEO_ENRICHED = (
    f"(FROM {_CLEANED} LEFT JOIN ({COUNTRY_CENTROIDS}) ON country = admin_name)"
)
_FLAGGED_IMPACTS = flag_outliers_sql(
    f"(SELECT *, 'impact' AS measure, {IMPACT} AS value FROM {_CLEANED})", "measure"
)

CLIMATE_HEAD_TAIL = """
    SELECT side, (row_number() OVER (PARTITION BY side ORDER BY row_id))::INTEGER AS position, * EXCLUDE (side)
    FROM ((SELECT 'head' AS side, * FROM crop_climate ORDER BY row_id LIMIT 5)
          UNION ALL (SELECT 'tail', * FROM crop_climate ORDER BY row_id DESC LIMIT 5))"""

CLIMATE_DESCRIBE = describe_sql(_CLEANED, NUMERIC_COLUMNS)

CLIMATE_VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column}::VARCHAR AS value, count(*) AS n_rows,
               count(*) / sum(count(*)) OVER () AS share, count(*) OVER () AS distinct_values
        FROM {_CLEANED} GROUP BY {column}"""
    for column in (
        "crop_year",
        "country",
        "region",
        "crop_type",
        "adaptation_strategies",
    )
)

CLIMATE_GEO_ENRICH = (
    f"SELECT row_id, country, continent, latitude, longitude FROM {_GEO_ENRICHED}"
)

LATITUDE_BANDS = f"""
    SELECT band_width, band_low::INTEGER AS band_low, (band_low + band_width)::INTEGER AS band_high,
           list_sort(list_distinct(list(country))) AS countries, count(row_id) AS n_rows
    FROM (SELECT band_width, unnest(range(-90, 91 - band_width, band_width)) AS band_low
          FROM (VALUES (10), (40)) AS widths(band_width))
    LEFT JOIN {_GEO_ENRICHED} ON latitude > band_low AND latitude <= band_low + band_width
    GROUP BY band_width, band_low"""

CROPS_BY_COUNTRY = f"""
    SELECT country, list_sort(list_distinct(list(crop_type))) AS crops, count(DISTINCT crop_type)::INTEGER AS crop_count
    FROM {_CLEANED} WHERE country IS NOT NULL GROUP BY country"""

STRATEGY_BY_CONTINENT = f"""
    WITH kept AS (
        SELECT row_id, continent, adaptation_strategies AS strategy FROM {_GEO_ENRICHED}
        WHERE continent IS NOT NULL AND adaptation_strategies IS NOT NULL
    ), cells AS (
        SELECT continent, unnest((SELECT list(DISTINCT strategy) FROM kept)) AS strategy
        FROM (SELECT DISTINCT continent FROM kept)
    )
    SELECT continent, strategy, count(row_id) AS n_rows
    FROM cells LEFT JOIN kept USING (continent, strategy) GROUP BY ALL"""

CLIMATE_FIRST_LAST_YEAR = f"""
    SELECT country, first_year, last_year,
           avg({TEMPERATURE}) FILTER (crop_year = first_year) AS temperature_first,
           avg({TEMPERATURE}) FILTER (crop_year = last_year) AS temperature_last,
           avg({PRECIPITATION}) FILTER (crop_year = first_year) AS precipitation_first,
           avg({PRECIPITATION}) FILTER (crop_year = last_year) AS precipitation_last
    FROM (SELECT *, min(crop_year) OVER () AS first_year, max(crop_year) OVER () AS last_year FROM {_CLEANED})
    WHERE country IS NOT NULL AND crop_year IN (first_year, last_year) GROUP BY ALL"""

REGION_EMISSION_RANKING = f"""
    SELECT *, row_number() OVER (ORDER BY mean_co2 NULLS LAST, country, region) AS position
    FROM (SELECT country, region, {round_half_even_sql(f"avg({EMISSIONS})")} AS mean_co2 FROM {_CLEANED}
          WHERE country IS NOT NULL AND region IS NOT NULL GROUP BY ALL)"""

CLIMATE_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{scope}' AS scope, * REPLACE ({round_half_even_sql("correlation")} AS correlation)
        FROM ({correlations_sql(f"{_GEO_ENRICHED} WHERE {condition}", (*MEASURE_COLUMNS, *COORDINATES))})"""
    for scope, condition in (
        ("all", "true"),
        ("two_countries", "country IN ('Russia', 'Canada')"),
        ("four_countries", "country IN ('China', 'France', 'Canada', 'Russia')"),
    )
)

CLIMATE_IQR_OUTLIERS = f"""
    SELECT measure, row_id, value, lower_fence, upper_fence, CASE WHEN value < q1 THEN 'low' ELSE 'high' END AS side
    FROM {flag_outliers_sql(unpivot_sql(_CLEANED, (TEMPERATURE, PRECIPITATION, EVENTS, IMPACT), "measure", "row_id,"), "measure")}
    WHERE outlier"""

HIGH_IMPACT_FLAGS = f"""
    SELECT row_id, value AS impact, upper_fence, outlier AND value > q3 AS high_impact FROM {_FLAGGED_IMPACTS}"""

IMPACT_OUTLIER_REPORT = f"""
    SELECT count(*) AS total_rows, count(*) FILTER (outlier) AS outlier_rows,
           100 * outlier_rows / nullif(total_rows, 0) AS outlier_pct,
           count(DISTINCT [country]) AS total_countries,
           count(DISTINCT [country]) FILTER (outlier) AS outlier_countries,
           count(DISTINCT [crop_year]) AS total_years, count(DISTINCT [crop_year]) FILTER (outlier) AS outlier_years
    FROM {_FLAGGED_IMPACTS}"""

IMPACT_OUTLIER_PROFILE = f"WITH flagged AS MATERIALIZED {_FLAGGED_IMPACTS} " + " UNION ALL ".join(
    f"""SELECT '{cohort}' AS cohort, statistics.*, correlation AS impact_correlation
        FROM ({describe_sql(relation, NUMERIC_COLUMNS)}) AS statistics
        JOIN ({correlations_sql(relation, NUMERIC_COLUMNS)}) ON column_a = column_name AND column_b = '{IMPACT}'"""
    for cohort, relation in (("all", "flagged"), ("outliers", "flagged WHERE outlier"))
)

IMPACT_OUTLIER_CORRELATIONS = correlations_sql(
    f"{_GEO_ENRICHED} WHERE row_id IN (SELECT row_id FROM {_FLAGGED_IMPACTS} WHERE outlier)",
    (*NUMERIC_COLUMNS, *COORDINATES),
)

# Append an all-null row so that every measure has an output row even if the table is empty.
CLIMATE_BOX_STATS = box_stats_sql(
    unpivot_sql(
        f"({_CLEANED} UNION ALL BY NAME SELECT NULL AS row_id)",
        MEASURE_COLUMNS,
        "measure",
    ),
    "measure",
)

CLIMATE_HISTOGRAMS = f"{histogram_sql(_CLEANED, YIELD, 30)} UNION ALL {histogram_sql(_CLEANED, IMPACT, 50)}"

_INDICATORS = " || ".join(
    f"list_transform({column}_values, lambda v: (v IS NOT DISTINCT FROM {column})::INTEGER)"
    for column in ("crop_type", "adaptation_strategies", "country", "continent")
)
CLIMATE_ONE_HOT = f"""
    WITH located AS MATERIALIZED {_GEO_ENRICHED}
    SELECT row_id, {_INDICATORS} AS indicators
    FROM (SELECT *, (SELECT list_sort(list_distinct(list(crop_type))) FROM located) AS crop_type_values,
                 (SELECT list_sort(list_distinct(list(adaptation_strategies))) FROM located)
                     AS adaptation_strategies_values,
                 (SELECT list_sort(list_distinct(list(country))) FROM located) AS country_values,
                 (SELECT list_sort(list_distinct(list(continent))) FROM located) AS continent_values
          FROM located)"""

REGION_TARGET_ENCODING = f"""
    SELECT row_id, region, coalesce(trust * own_mean + (1 - trust) * prior, prior) AS region_enc
    FROM (SELECT *, avg({IMPACT}) OVER () AS prior, avg({IMPACT}) OVER same_region AS own_mean,
                 1 / (1 + exp(-(count({IMPACT}) OVER same_region - 20) / 10)) AS trust
          FROM {_CLEANED} WINDOW same_region AS (PARTITION BY region))"""

IMPACT_PREDICTOR_COMPARISON = f"""
    WITH predicted AS (
        SELECT {IMPACT} AS impact, avg({IMPACT}) OVER (PARTITION BY crop_type) AS crop_mean,
               CASE WHEN min({YIELD}) OVER () = max({YIELD}) OVER () THEN avg({IMPACT}) OVER ()
                    ELSE regr_intercept({IMPACT}, {YIELD}) OVER () + regr_slope({IMPACT}, {YIELD}) OVER () * {YIELD}
               END AS yield_line
        FROM {_CLEANED} WHERE crop_type IS NOT NULL AND {YIELD} IS NOT NULL AND {IMPACT} IS NOT NULL
    ) """ + " UNION ALL ".join(
    f"""SELECT '{model}' AS model, count(*) AS n, avg(({model} - impact) ** 2) AS mse, sqrt(mse) AS rmse,
               avg(abs({model} - impact)) AS mae, 1 - mse / nullif(var_pop(impact), 0) AS r2
        FROM predicted"""
    for model in ("crop_mean", "yield_line")
)


def _trend_sql(dimension: str, measure: str, statistic: str) -> str:
    agg_expr = {
        "mean": f"avg({measure})",
        "sum": f"coalesce(sum({measure}), 0)",
        "count": "count(*)",
    }[statistic]
    return f"""
        SELECT '{dimension}' AS dimension, {dimension}::VARCHAR AS item, '{measure}' AS measure,
               '{statistic}' AS statistic, ({round_half_even_sql(agg_expr) if measure == EMISSIONS else agg_expr})::DOUBLE AS value
        FROM located WHERE {dimension} IS NOT NULL GROUP BY {dimension}"""


CLIMATE_ANALYSIS_JOB = f"WITH located AS MATERIALIZED {_GEO_ENRICHED} " + " UNION ALL ".join(
    [
        *(
            _trend_sql("crop_year", measure, "mean")
            for measure in (TEMPERATURE, PRECIPITATION, EMISSIONS, PESTICIDE)
        ),
        _trend_sql("crop_year", EVENTS, "sum"),
        *(
            _trend_sql("country", measure, "mean")
            for measure in (TEMPERATURE, EMISSIONS, IRRIGATION, IMPACT)
        ),
        *(_trend_sql("country", measure, "sum") for measure in (EVENTS, YIELD)),
        _trend_sql("crop_type", YIELD, "sum"),
        _trend_sql("continent", "rows", "count"),
        *(
            f"""SELECT 'year_extremes', '{agg_func}', '{EVENTS}', 'sum', {agg_func}(value)
                FROM ({_trend_sql("crop_year", EVENTS, "sum")})"""
            for agg_func in ("min", "max")
        ),
    ]
)
