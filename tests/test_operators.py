import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, when, xxhash64

from tablelens.operators import (
    aggregates,
    distributions,
    outliers,
    profiling,
    quantiles,
    ranking,
    sampling,
)
from tablelens.operators.correlation import correlations
from tablelens.operators.geometry import with_centroid
from tablelens.operators.joins import LookupTable, join_lookup
from tablelens.plans.climate.queries import climate_random_sample
from tablelens.sources.tables import create_literal_df
from tests.support import assert_rows_equal, to_sorted_pandas, get_physical_plan, table


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles keep all eight partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows with skewed keys: one third have key 0 and one sixth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 1201 + 1)
    return spark.range(0, 3000, 1, 5).select(
        "id", key.alias("key"), (F.hash("id") % 500 / 7).alias("value")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_uses_salted_join_and_matches_broadcast_join(spark, skewed, how):
    lookup_df = create_literal_df(
        spark,
        [(key, str(key)) for key in (None, *range(0, 1300, 2))],
        "key bigint, name string",
    )
    salted_df = LookupTable(lookup_df, 2**40).join_to(skewed, ["key"], how)
    broadcast_df = join_lookup(skewed, lookup_df, ["key"], how)
    assert "SortMergeJoin" in get_physical_plan(
        salted_df
    ) and "SortMergeJoin" not in get_physical_plan(broadcast_df)
    assert_rows_equal(salted_df, broadcast_df)
    assert salted_df.where("key IS NULL").count() == (0 if how == "left_anti" else 500)


def test_salting_distributes_identical_hot_key_rows_across_partitions(
    spark, many_partitions
):
    facts_df = spark.range(0, 90_000, 1, 32).select(
        when(col("id") % 3 > 0, 0).otherwise(col("id")).alias("key")
    )
    joined_df = LookupTable(spark.range(1000).toDF("key"), 2**40).join_to(
        facts_df, ["key"], "left_semi"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_334 and max(partition_sizes) < 60_000 * 0.6


@pytest.mark.parametrize("fan_out", [8, quantiles.BUCKETS_PER_REFINEMENT])
def test_column_quantiles_are_exact(spark, many_partitions, fan_out):
    rng, n = np.random.default_rng(0), 120_000
    data = {
        "skewed": rng.lognormal(0, 3, n),
        "tied": rng.choice([0.0, 1.0, 2.0], n, p=[0.25, 0.5, 0.25]),
    }
    for size in (0, 1, 4, 102, 1080):
        data[f"first_{size}"] = np.where(
            np.arange(n) < size, rng.normal(size=n), np.nan
        )
    data["narrow"] = 1e9 + np.arange(n) * 1e-6
    data["wide"] = rng.choice([-1, -0.0, 0, 1], n) * 10 ** rng.uniform(-99, 99, n)
    df = profiling.nullify_non_finite(spark.createDataFrame(pd.DataFrame(data)))
    probabilities = [0.75, 0.0, 0.25, 0.5, 0.501, 1.0]
    actual = quantiles.column_quantiles(df, list(data), probabilities, fan_out)
    assert actual.pop("first_0") == [None] * 6
    for column, values in actual.items():
        assert values == pytest.approx(
            np.nanquantile(data[column], probabilities), rel=1e-13, abs=0
        )


def test_box_stats_handle_groups_spanning_partitions(skewed, many_partitions):
    expected = []
    for key, values in skewed.toPandas().groupby("key", dropna=False).value:
        q1, median, q3 = np.quantile(values, quantiles.QUARTILES)
        inliers = values[
            values.between(q1 - 1.5 * (q3 - q1) - 1e-9, q3 + 1.5 * (q3 - q1) + 1e-9)
        ]
        stats = (
            len(values),
            q1,
            median,
            q3,
            inliers.min(),
            inliers.max(),
            len(values) - len(inliers),
        )
        expected.append((None if math.isnan(key) else int(key), *stats))
    assert_rows_equal(outliers.grouped_box_stats(skewed, ["key"], "value"), expected)


def test_values_on_iqr_fences_are_not_outliers(spark):
    df = create_literal_df(
        spark,
        list(enumerate([-1.0, 2, 2, 2, 3, 4, 4, 7, 7.1, None])),
        "id int, x double",
    )
    assert_rows_equal(
        outliers.list_outliers(df, "id", ["x"]), [("x", 8, 7.1, -1.0, 7.0, "high")]
    )


def test_global_row_numbers_are_consecutive_across_partitions(skewed, many_partitions):
    numbered_pdf = to_sorted_pandas(
        ranking.with_global_row_number(skewed, ["value", "id"]), "value", "id"
    )
    assert numbered_pdf.position.tolist() == list(range(1, 3001))


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 2, Partial" in get_physical_plan(
        ranking.top_n_per_group(skewed, ["key"], ["id"], 2)
    )


def test_peak_periods(spark):
    rows = [
        ("gap", 2000, 1.0),
        ("gap", 2001, 3.0),
        ("gap", 2005, 2.0),
        ("gap", 2006, 0.0),
        ("blank", 2000, None),
    ]
    rows += [
        ("tie", None, 5.0),
        ("tie", 2001, 5.0),
        ("tie", 2000, None),
        ("tie", 1999, 4.0),
    ]
    periods_df = create_literal_df(spark, rows, "name string, year int, score double")
    expected = [
        ("gap", 2001, 3.0, 1.0, 2.0),
        ("tie", 2001, 5.0, None, 5.0),
        ("blank", 2000, None, None, None),
    ]
    assert_rows_equal(
        ranking.find_peak_periods(periods_df, ["name"], ["year"], "score"), expected
    )


def test_correlations_use_complete_pairs_and_are_null_for_constants(spark):
    rows = [(1, 1, 0.1), (2, 5, 0.1), (4, 3, 0.1), (None, 9, 0.7), (7, None, 0.1)]
    df = create_literal_df(spark, rows, "a double, b double, c double").repartition(3)
    matrix = {
        (row[0], row[1]): row[2:] for row in correlations(df, df.columns).collect()
    }
    assert (
        matrix["a", "b"] == matrix["b", "a"] == (3, pytest.approx(0.327327, abs=1e-6))
    )
    assert matrix["a", "c"] == (4, None)
    assert matrix["c", "c"] == (5, pytest.approx(1))


def test_correlations_are_numerically_stable_across_batches_with_large_offset(spark):
    df = spark.range(0, 70_000, 1, 3).selectExpr(
        "1e9 + id / 1e4 AS a", "id + hash(id) / 1e5 AS b", "0.1D AS c"
    )
    actual = {
        row.column_b: row.correlation
        for row in correlations(df, df.columns).where("column_a = 'a'").collect()
    }
    assert actual.pop("c") is None
    assert actual == pytest.approx(
        {"a": 1, "b": np.corrcoef(df.drop("c").toPandas().T)[0, 1]}, rel=1e-7
    )


def test_histograms_handle_varying_constant_and_all_null_columns(spark):
    df = create_literal_df(
        spark,
        [(0, 5, None), (0.5, 5, None), (3, 5, None)],
        "a double, b double, c double",
    )
    expected = [
        ("a", 0, 0, 1, 2),
        ("a", 1, 1, 2, 0),
        ("a", 2, 2, 3, 1),
        ("b", 0, 4.5, 5, 0),
        ("b", 1, 5, 5.5, 3),
    ]
    assert_rows_equal(distributions.histograms(df, {"a": 3, "b": 2, "c": 2}), expected)


def test_kernel_density_is_close_to_the_exact_curve(spark):
    rng = np.random.default_rng(1)
    groups = {
        "long tail": rng.lognormal(0, 2, 4000),
        "lone outlier": np.append(rng.normal(size=3000), 1e6),
    }
    groups |= {"two values": np.array([1.0, 2.0]), "constant": np.full(7, 0.1)}
    df = spark.createDataFrame(
        pd.concat(
            pd.DataFrame({"hue": name, "v": values}) for name, values in groups.items()
        )
    )
    curves = dict(
        list(
            to_sorted_pandas(
                distributions.kernel_density(df, ["v"], ["hue"]), "grid_index"
            ).groupby("hue")
        )
    )
    assert set(curves) == set(groups) - {"constant"}
    for name, curve in curves.items():
        values = groups[name]
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
        )
        expected = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(
            axis=1
        ) / (bandwidth * math.sqrt(2 * math.pi))
        np.testing.assert_allclose(curve.x, grid, atol=1e-9 * bandwidth)
        np.testing.assert_allclose(curve.density, expected, atol=0.001 * expected.max())


def test_category_shares_raises_above_cardinality_limit(skewed):
    with pytest.raises(ValueError, match="more than 10 categories"):
        aggregates.category_shares(skewed, ["key"], limit=10)


def test_centroids(spark):
    def make_ring(points, is_hole=False):
        return {"is_hole": is_hole, "points": [{"x": x, "y": y} for x, y in points]}

    triangle = [(0, 0), (6, 0), (0, 3)]
    square = [(0, 0), (4, 0), (4, 4), (0, 4)]
    shapes = {
        "triangle": ([make_ring(triangle)], 1.0, 2.0),
        "reversed, closed, repeated": (
            [make_ring([*triangle[::-1], triangle[0], triangle[2]])],
            1.0,
            2.0,
        ),
        "with a hole": (
            [make_ring(square), make_ring([(0, 0), (2, 0), (2, 4), (0, 4)], True)],
            2.0,
            3.0,
        ),
        "with a line": (
            [make_ring(triangle), make_ring([(9, 9), (11, 11)]), make_ring([])],
            1.0,
            2.0,
        ),
        "all hole": ([make_ring(square), make_ring(square, True)], None, None),
        "empty": ([], None, None),
        "null": (None, None, None),
    }
    schema = "name string, rings array<struct<is_hole: boolean, points: array<struct<x: double, y: double>>>>"
    df = create_literal_df(
        spark, [(name, rings) for name, (rings, *_) in shapes.items()], schema
    )
    assert_rows_equal(
        with_centroid(df),
        [(name, *centroid) for name, (_, *centroid) in shapes.items()],
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df: sampling.sample_rows(df, "id", 10),
        lambda df: sampling.sample_per_group(df, "id", ["key"], 2),
        lambda df: sampling.sample_with_replacement(df, "id", 500),
        lambda df: sampling.with_folds(df, "id", 5, ["key"]),
        lambda df: sampling.with_exact_split(df, "id"),
    ],
)
def test_sampling_is_independent_of_row_order_and_partitioning(spark, skewed, draw):
    expected = draw(skewed).toArrow()
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    try:
        assert_rows_equal(draw(skewed.orderBy("value").repartition(2)), expected)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)


def test_sampling_with_replacement_is_uniform(spark):
    sampled_pdf = to_sorted_pandas(
        sampling.sample_with_replacement(spark.range(10, 110, 10), "id", 10_000),
        "draw_no",
    )
    assert sampled_pdf.draw_no.tolist() == list(range(1, 10_001))
    assert all(850 < Counter(sampled_pdf.id)[key] < 1150 for key in range(10, 110, 10))
    assert sampling.sample_with_replacement(spark.range(0), "id", 5).isEmpty()


def test_each_epoch_is_an_independent_permutation(skewed, many_partitions):
    batches_pdf = to_sorted_pandas(
        sampling.assign_shuffled_batches(skewed, "id", 3, 32), "epoch", "id"
    )
    positions = batches_pdf.position.to_numpy().reshape(3, -1)
    assert (np.sort(positions) == np.arange(3000)).all() and (
        batches_pdf.batch == batches_pdf.position // 32
    ).all()
    assert np.abs(np.corrcoef([*positions, np.arange(3000)]) - np.eye(4)).max() < 0.08


def test_folds_are_balanced_within_each_stratum(skewed):
    folds_df = sampling.with_folds(skewed, "id", 5, ["key"]).where(
        "key = 0 OR key IS NULL"
    )
    assert_rows_equal(
        folds_df.groupBy("key", "fold").count().drop("fold"),
        [(0, 200), (None, 100)] * 5,
    )


@pytest.mark.parametrize("n", [0, 1, 15, 1001])
def test_exact_split_holds_out_twenty_percent_rounded_up(spark, n):
    assert sampling.with_exact_split(spark.range(n), "id").where(
        "split = 'test'"
    ).count() == -(-n // 5)


def test_hash_quantile_is_exact_using_only_bucket_refinement(spark):
    hashes_df = spark.range(50_000).select(xxhash64("id").alias("hash"))
    assert (
        sampling.find_hash_quantile(hashes_df, Fraction(1, 5), max_sorted=0)
        == to_sorted_pandas(hashes_df, "hash").hash[9_999]
    )


def test_random_sample_has_requested_size_and_is_uniform(spark, sample_dir):
    ids = np.sort(table(sample_dir, "crop_climate")["row_id"])
    samples = [
        to_sorted_pandas(
            climate_random_sample(spark, sample_dir, 500, seed), "row_id"
        ).row_id
        for seed in range(6)
    ]
    assert all(
        sample.nunique() == len(sample) == 500 and sample.isin(ids).all()
        for sample in samples
    )
    decile_counts = np.bincount(
        ids.searchsorted(np.concatenate(samples)) * 10 // len(ids), minlength=10
    )
    # 28 is the approximate chi-squared critical value for nine degrees of freedom at p = 0.001.
    assert ((decile_counts - 300) ** 2 / 300).sum() < 28
    assert samples[0].isin(samples[1]).mean() == pytest.approx(500 / len(ids), abs=0.05)


def test_sample_at_most_returns_input_or_downsamples_to_limit(spark):
    df = spark.range(20_000)
    sampled_ids = to_sorted_pandas(sampling.sample_at_most(df, 1000, ["id"]), "id").id
    assert sampling.sample_at_most(df, 20_000, ["id"]) is df
    assert sampled_ids.nunique() == 1000 and sampled_ids.mean() == pytest.approx(
        10_000, rel=0.06
    )


def test_crosstab_supports_high_cardinality_columns(spark):
    df = spark.range(12_000).selectExpr("string(id % 3) AS side", "string(id) AS kind")
    crosstab_df = aggregates.crosstab(df, "side", "kind")
    summary_df = crosstab_df.groupBy(
        "n_rows", "share", expr("int(kind) % 3 = int(side)")
    ).count()
    assert_rows_equal(
        summary_df, [(0, 0.0, False, 24_000), (1, 1 / 4000, True, 12_000)]
    )
