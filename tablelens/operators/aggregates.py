"""Counts, shares, cross-tabulations and cohort summaries."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    min_by,
    nullifzero,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tablelens.functions.columns import ColumnOrName, all_not_null, alias_all
from tablelens.operators.joins import join_lookup
from tablelens.operators.ranking import top_n, with_global_row_number
from tablelens.runtime import materialize

SKETCH_BITS = 14


def sum_or_zero(column: ColumnOrName) -> Column:
    """Aggregate to the sum as a double, or 0 if there are no non-null values."""
    return coalesce(F.sum(column).cast("double"), lit(0.0))


def percent_where(condition: Column, among: Column | None = None) -> Column:
    """Aggregate to the percentage of rows that meet a condition. A null condition counts as false."""
    among = lit(True) if among is None else among
    return try_divide(count_if(among & condition) * 100.0, count_if(among))


def sorted_distinct(column: ColumnOrName) -> Column:
    """Aggregate a categorical column to its distinct non-null values in ascending order."""
    return array_sort(collect_set(column))


def concat_distinct(column: ColumnOrName, separator: str = ", ") -> Column:
    """Aggregate to a delimited string of the `sorted_distinct` values, or null if there are none."""
    return when(count(column) > 0, array_join(sorted_distinct(column), separator))


def approx_distinct_count(column: str) -> Column:
    """Aggregate to the approximate count of distinct non-null values, with a standard error under 1%."""
    # Hash the values first because the HyperLogLog sketch ignores empty strings.
    hashed = when(isnotnull(column), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_BITS))


def first_non_null(column: str, order_by: str) -> Column:
    """Aggregate to the first non-null value when sorted by ``order_by``."""
    return min_by(column, when(isnotnull(column), col(order_by)))


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    agg_fn: Callable[[str], Mapping[str, Column]],
    label_col: str = "column_name",
) -> DataFrame:
    """Return one row per column with the named aggregates built by ``agg_fn``, even for an empty table.

    All columns are aggregated in a single scan.
    """
    rows = [
        struct(lit(column).alias(label_col), *alias_all(agg_fn(column)))
        for column in columns
    ]
    return df.agg(array(*rows).alias("rows")).select(inline("rows"))


def cohort_means(
    df: DataFrame, columns: Sequence[str], cohorts: Mapping[str, Column]
) -> DataFrame:
    """Return one row per ``feature`` with its mean in each cohort. A row counts in every cohort it matches."""
    flagged = df.select(*columns, *alias_all(cohorts))

    def build_mean_aggs(column: str) -> dict[str, Column]:
        return {cohort: avg(when(col(cohort), col(column))) for cohort in cohorts}

    return summarize_columns(flagged, columns, build_mean_aggs, "feature")


def explode_cohorts(
    df: DataFrame, cohorts: Mapping[str, Column], label_col: str = "cohort"
) -> DataFrame:
    """Explode each row into one row per matching cohort, labelled with the cohort name."""
    memberships = array(*(when(condition, name) for name, condition in cohorts.items()))
    return df.withColumn(label_col, explode(memberships)).filter(isnotnull(label_col))


def _unpivot_as_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*(col(column).cast("string") for column in columns)).unpivot(
        [], None, "column_name", "value"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and share of every value in each column, including null, with the column's cardinality."""
    counts = materialize(
        _unpivot_as_strings(df, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_rows"))
    )
    column_totals = counts.groupBy("column_name").agg(
        F.sum("n_rows").alias("total"), count("*").alias("distinct_values")
    )
    share = (col("n_rows") / col("total")).alias("share")
    joined = counts.join(broadcast(column_totals), "column_name")
    return joined.select("column_name", "value", "n_rows", share, "distinct_values")


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact number of ``distinct_values`` in each column, counting null as a value."""
    values = _unpivot_as_strings(df, columns).distinct()
    return summarize_columns(
        values,
        columns,
        lambda name: {"distinct_values": count_if(values.column_name == name)},
    )


def category_shares(
    df: DataFrame, columns: Sequence[str], limit: int
) -> dict[str, dict[str, float]]:
    """Map each column's non-null values, as sorted strings, to their share of all rows.

    Raises ``ValueError`` if the columns have more than ``limit`` categories in total, including null.
    """
    counts = (
        _unpivot_as_strings(df, columns)
        .groupBy("column_name", "value")
        .count()
        .orderBy("value")
        .take(limit + 1)
    )
    if len(counts) > limit:
        raise ValueError(f"more than {limit} categories in {', '.join(columns)}")
    shares = {column: {} for column in columns}
    total_rows = sum(n for _, _, n in counts) / len(columns)
    for column, value, n in counts:
        if value is not None:
            shares[column][value] = n / total_rows
    return shares


def crosstab(df: DataFrame, row_key: str, col_key: str) -> DataFrame:
    """Return ``n_rows`` and its ``share`` of the row total for all combinations of two string columns, zero-filled."""
    counts = materialize(
        df.filter(all_not_null(row_key, col_key))
        .groupBy(row_key, col_key)
        .agg(count("*").alias("n"))
    )
    categories = with_global_row_number(
        counts.select(col_key).distinct(), [col_key], "_position"
    )
    positions = explode(sequence(lit(0), lit(categories.count()))).alias("_position")
    grid = counts.groupBy(row_key).agg(F.sum("n").alias("total")).select("*", positions)
    cells = join_lookup(grid, categories, ["_position"], "inner").join(
        counts, [row_key, col_key], "left"
    )
    n_rows = zeroifnull("n")
    return cells.select(
        row_key, col_key, n_rows.alias("n_rows"), (n_rows / col("total")).alias("share")
    )


def count_by_listed_values(
    df: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Return each listed value's 1-based ``position`` and its ``n_rows``, which is null if it never occurs."""

    def build_aggs(value: str) -> dict[str, Column]:
        return {
            "position": lit(values.index(value) + 1),
            "n_rows": nullifzero(count_if(col(column) == value)),
        }

    return summarize_columns(df, values, build_aggs, column)


def filter_top_categories(df: DataFrame, column: str, n: int) -> DataFrame:
    """Keep rows with one of the ``n`` most frequent non-null values, breaking ties by value."""
    counts = df.filter(isnotnull(column)).groupBy(column).count()
    top_categories = top_n(counts, [desc("count"), column], n).select(column)
    return df.join(broadcast(top_categories), column, "left_semi")


def compare_first_last_period(
    df: DataFrame, key: str, period_col: str, measures: Mapping[str, str]
) -> DataFrame:
    """Return each key's means in the earliest and latest periods of the whole table.

    ``measures`` maps a name to a column and yields ``<name>_first`` and ``<name>_last``. The two
    periods are collected first so that the period filter can be pushed down to the scan.
    """
    period_type = df.schema[period_col].dataType
    first, last = (
        lit(bound).cast(period_type)
        for bound in df.agg(F.min(period_col), F.max(period_col)).first()
    )
    means = {
        f"{name}_{suffix}": avg(when(col(period_col) == bound, col(column)))
        for name, column in measures.items()
        for suffix, bound in (("first", first), ("last", last))
    }
    boundary_rows = df.filter(isnotnull(key) & col(period_col).isin(first, last))
    return boundary_rows.groupBy(key).agg(
        first.alias("first_period"), last.alias("last_period"), *alias_all(means)
    )


def aggregate_with_total(
    df: DataFrame, key: str, aggs: Mapping[str, Column]
) -> DataFrame:
    """Aggregate per non-null key (``scope`` is the key's name) and over all rows (``scope`` is ``all``).

    Both levels are computed in one scan. An empty table still gets a grand total row, which a rollup would omit.
    """
    if df.isEmpty():
        null_key = lit(None).cast(df.schema[key].dataType)
        return df.agg(lit("all").alias("scope"), null_key.alias(key), *alias_all(aggs))
    scope = when(grouping(key) == 1, "all").when(isnotnull(key), key)
    groups = df.rollup(key).agg(scope.alias("scope"), *alias_all(aggs))
    return groups.filter(isnotnull("scope")).select("scope", key, *aggs)


def aggregate_over_top_n(agg_expr: Column) -> Column:
    """Apply an aggregate over an unpartitioned window. Use only on small top-n results."""
    return agg_expr.over(Window.partitionBy())
