"""DuckDB reference queries for the asteroid summaries."""

from itertools import combinations

from tablelens.plans.asteroids.approaches import FEATURES
from tablelens.plans.sql import (
    bin_index_sql,
    correlations_sql,
    describe_sql,
    finite_or_null,
)

_HAS_FINITE_FEATURES = " AND ".join(
    f"coalesce(isfinite({feature}), false)" for feature in FEATURES
)
_COLUMNS = (*FEATURES, "hazardous")
_FINITE_VALUES = f"(SELECT {', '.join(f'{finite_or_null(column)} AS {column}' for column in _COLUMNS)} FROM neo_approaches)"

NEO_CLASS_SHARES = f"""
    SELECT CASE WHEN NOT ({_HAS_FINITE_FEATURES}) THEN 'unmeasured' WHEN hazardous THEN 'hazardous'
                WHEN NOT hazardous THEN 'harmless' ELSE 'unlabelled' END AS kind,
           count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
    FROM neo_approaches GROUP BY kind"""

NEO_DESCRIBE = describe_sql(_FINITE_VALUES, _COLUMNS)

NEO_CORRELATIONS = correlations_sql(_FINITE_VALUES, _COLUMNS)

NEO_PAIR_DENSITY = f"""
    WITH binned AS (
        SELECT hazardous, {", ".join(f"{bin_index_sql(feature)} AS {feature}_bin" for feature in FEATURES)}
        FROM neo_approaches WHERE {_HAS_FINITE_FEATURES} AND hazardous IS NOT NULL
    ) """ + " UNION ALL ".join(
    f"""SELECT '{x}' AS feature_x, '{y}' AS feature_y, hazardous, {x}_bin AS bin_x, {y}_bin AS bin_y, count(*) AS n_rows
        FROM binned GROUP BY ALL"""
    for x, y in combinations(FEATURES, 2)
)
