import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tablelens.ml import metrics
from tablelens.ml.encoding import OneHotEncoding, TargetEncoding, compute_class_weights
from tablelens.ml.matrices import to_lists
from tablelens.ml.scaling import StandardScaler
from tablelens.sources.tables import create_literal_df
from tests.support import assert_rows_equal


def create_features_df(spark, features, labels):
    columns = {
        "row_id": np.arange(len(features)),
        "label": labels,
        "features": to_lists(features),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def rings(spark):
    """Return train and test sets with class 1 inside a circle (not linearly separable) and 5% label noise."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(900, 2))
    labels = (np.linalg.norm(points, axis=1) < 1) ^ (rng.random(900) < 0.05)
    df = create_features_df(spark, points, labels.astype(np.int32))
    return df.filter("row_id < 600"), df.filter("row_id >= 600")


def test_standard_scaler_uses_population_stddev(spark, store):
    df = create_literal_df(
        spark,
        [(1, 0.1, None), (2, 0.1, None), (3, 0.1, None)],
        "a double, b double, c double",
    )
    scaler = StandardScaler.fit(df.repartition(2), df.columns)
    assert (
        StandardScaler.from_table(store.write("scaling", scaler.to_table(spark)))
        == scaler
    )
    assert_rows_equal(
        df.select(scaler.features()),
        [([sign * math.sqrt(1.5), 0.0, None],) for sign in (-1, 0, 1)],
    )


def test_encodings_round_trip_and_handle_unseen_categories(spark, store):
    train_df = create_literal_df(
        spark,
        [("a", 4.0)] * 20 + [(None, 0.0)] * 20 + [("b", None)],
        "name string, y double",
    )
    test_df = create_literal_df(
        spark, [("a",), ("b",), ("new",), (None,)], "name string"
    )
    target_encoder = TargetEncoding.from_table(
        store.write("target", TargetEncoding.fit(train_df, "name", "y").to_table())
    )
    one_hot_encoder = OneHotEncoding.from_table(
        store.write("hot", OneHotEncoding.fit(train_df, ["name"]).to_table(spark))
    )
    encoded_df = target_encoder.transform(test_df, "code").select(
        "name", "code", one_hot_encoder.indicators()
    )
    assert_rows_equal(
        encoded_df,
        [
            ("a", 3.0, [1, 0]),
            ("b", 2.0, [0, 1]),
            ("new", 2.0, [0, 0]),
            (None, 1.0, [0, 0]),
        ],
    )


def test_class_weights_balance_the_classes(spark):
    labels_df = create_literal_df(spark, [(0,), (0,), (0,), (1,)], "label int")
    assert_rows_equal(
        compute_class_weights(labels_df, "label"),
        [(0, 0, 2, 3, 2 / 3), (1, 1, 2, 1, 2.0)],
    )


def test_class_without_predictions_scores_zero(spark):
    scored_df = create_literal_df(
        spark,
        [("a", "a"), ("a", "a"), ("a", "a"), ("b", "a")],
        "label string, prediction string",
    )
    expected = [
        ("a", 3 / 4, 1.0, 6 / 7, 3),
        ("b", 0.0, 0.0, 0.0, 1),
        ("c", 0.0, 0.0, 0.0, 0),
    ]
    expected += [
        ("macro avg", 1 / 4, 1 / 3, 2 / 7, 4),
        ("weighted avg", 9 / 16, 3 / 4, 9 / 14, 4),
    ]
    assert_rows_equal(
        metrics.class_report(metrics.confusion_matrix(scored_df, "abc")), expected
    )
