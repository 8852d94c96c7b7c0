"""Asteroid analysis queries that read from a data directory."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tablelens.ml.scaling import StandardScaler
from tablelens.operators import distributions, profiling
from tablelens.operators.correlation import correlations
from tablelens.plans.asteroids import jobs
from tablelens.plans.asteroids.approaches import (
    FEATURES,
    HazardModel,
    HoldoutSplit,
    class_shares,
    build_feature_rows,
    filter_scorable,
    standardised,
    filter_trainable,
)
from tablelens.sources.datasets import NEO_APPROACHES
from tablelens.sources.inputs import Input
from tablelens.sources.store import Store
from tablelens.sources.tables import load


def _load_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, NEO_APPROACHES)


def _numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.nullify_non_finite(
        _load_approaches(spark, data_dir).select(
            *FEATURES, col("hazardous").cast("int")
        )
    )


def neo_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution, including counts of unusable records."""
    return class_shares(_load_approaches(spark, data_dir))


def neo_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the features and label, which show why the features need scaling."""
    numeric_df = _numbers(spark, data_dir)
    return profiling.describe(numeric_df, numeric_df.columns)


def neo_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations among the features and the hazard label."""
    numeric_df = _numbers(spark, data_dir)
    return correlations(numeric_df, numeric_df.columns)


def neo_class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-class kernel densities of the standardised features, omitting the redundant ``est_diameter_max``."""
    df = filter_trainable(_load_approaches(spark, data_dir))
    scaler = StandardScaler.fit(
        df, [name for name in FEATURES if name != "est_diameter_max"]
    )
    scaled_df = df.withColumns({name: scaler.scale(name) for name in scaler.names})
    return distributions.kernel_density(scaled_df, scaler.names, ["hazardous"])


def neo_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram for every pair of features, by class."""
    return distributions.pair_density(
        filter_trainable(_load_approaches(spark, data_dir)), FEATURES, hue=["hazardous"]
    )


def neo_train_test_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return standardised feature rows with an exact 80/20 split, and save the fitted scaler for reuse."""
    holdout = HoldoutSplit.of(_load_approaches(spark, data_dir))
    Store(spark, output).write("scaling", holdout.scaler.to_table(spark))
    return holdout.rows


def hazard_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five classifiers, each with and without oversampling, on the same test set."""
    return jobs.compare_hazard_models(
        Input(NEO_APPROACHES.path_in(data_dir)), Store(spark)
    )


def hazard_tuned_forest_job(
    spark: SparkSession, data_dir: str, method: str = "random"
) -> DataFrame:
    """Score every record, labelled or not, with the best model saved by a ``grid`` or ``random`` search."""
    return jobs.tune_and_score_hazards(
        Input(NEO_APPROACHES.path_in(data_dir)), Store(spark), Store(spark), method
    )
