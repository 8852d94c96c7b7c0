"""DuckDB SQL fragments shared by the analysis queries."""

from collections.abc import Sequence


def finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"


def parse_decimal_sql(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}') THEN {finite_or_null(f'try_cast({expr} AS DOUBLE)')} END"


def parse_integer_sql(expr: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def parse_boolean_sql(expr: str) -> str:
    return f"CASE lower(trim({expr}, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END"


def round_half_up_sql(expr: str) -> str:
    return f"round(({expr})::DECIMAL(38, 10), 2)::DOUBLE"


def round_half_even_sql(expr: str, scale: int = 2, cast_scale: int = 10) -> str:
    return f"round_even((({expr})::DECIMAL(30, {cast_scale}) * {10**scale})::DOUBLE, 0) / {10**scale}"


def quote_literals(values: Sequence[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def unpivot_sql(
    table: str, columns: Sequence[str], variable_column: str, id_columns_sql: str = ""
) -> str:
    """Build a subquery that unpivots ``columns`` into ``variable_column`` and ``value``, keeping the ID columns."""
    selects = (
        f"SELECT {id_columns_sql} '{column}' AS {variable_column}, {column}::DOUBLE AS value FROM {table}"
        for column in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def describe_sql(table: str, columns: Sequence[str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{column}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
                   quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
                   max(v) AS max
            FROM (SELECT {column}::DOUBLE AS v FROM {table})"""
        for column in columns
    )


def correlations_sql(table: str, columns: Sequence[str]) -> str:
    names = f"[{quote_literals(columns)}]"
    return f"""
        WITH pairs AS (SELECT column_a, unnest({names}) AS column_b FROM (SELECT unnest({names}) AS column_a)),
        cells AS (SELECT [{", ".join(f"{column}::DOUBLE" for column in columns)}] AS row_values FROM {table}),
        paired AS (
            SELECT column_a, a, unnest({names}) AS column_b, unnest(row_values) AS b
            FROM (SELECT row_values, unnest({names}) AS column_a, unnest(row_values) AS a FROM cells)
        )
        SELECT column_a, column_b, count(a) AS n,
               CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
        FROM pairs LEFT JOIN (FROM paired WHERE a IS NOT NULL AND b IS NOT NULL) USING (column_a, column_b)
        GROUP BY ALL"""


def flag_outliers_sql(table: str, group_key: str) -> str:
    """Build a subquery that adds per-group quartiles, IQR fences and an ``outlier`` flag for ``value``."""
    return f"""(
        SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
               coalesce(lower_fence - value > 1e-9 OR value - upper_fence > 1e-9, false) AS outlier
        FROM {table} JOIN (
            SELECT {group_key}, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
                   quantile_cont(value, 0.75) AS q3
            FROM {table} GROUP BY ALL
        ) USING ({group_key}))"""


def box_stats_sql(table: str, group_key: str) -> str:
    return f"""
        SELECT {group_key}, count(value) AS n, q1, median, q3, min(value) FILTER (NOT outlier) AS whisker_low,
               max(value) FILTER (NOT outlier) AS whisker_high, count(*) FILTER (outlier) AS n_outliers
        FROM {flag_outliers_sql(table, group_key)} GROUP BY ALL"""


def histogram_sql(table: str, column: str, bins: int) -> str:
    return f"""FROM (
        WITH observed AS (
            SELECT {column} AS value,
                   CASE WHEN min({column}) OVER () = max({column}) OVER () THEN 0.5 ELSE 0 END AS pad,
                   min({column}) OVER () - pad AS lo, max({column}) OVER () + pad AS hi,
                   least({bins} - 1, floor({bins} * (value - lo) / (hi - lo) + 1e-9)) AS bin
            FROM {table} WHERE {column} IS NOT NULL
        )
        SELECT '{column}' AS measure, bin::INTEGER AS bin, lo + bin * (hi - lo) / {bins} AS bin_low,
               lo + (bin + 1) * (hi - lo) / {bins} AS bin_high, count(value) AS n_rows
        FROM (SELECT *, unnest(range({bins})) AS bin FROM (SELECT DISTINCT lo, hi FROM observed))
        LEFT JOIN observed USING (lo, hi, bin) GROUP BY ALL)"""


def bin_index_sql(column: str, min_range: float = 0) -> str:
    """Build an expression that assigns each value to one of 30 equal-width bins between the column's min and max."""
    low = f"min({column}) OVER ()"
    high = f"max({column}) OVER ()"
    index = f"least(29, floor(30 * ({column} - {low}) / ({high} - {low}) + 1e-9))"
    return f"(CASE WHEN {high} - {low} <= {min_range} THEN 0 ELSE {index} END)::INTEGER"
