"""Tests for sparse encoding, which keeps its category dictionary in a DataFrame regardless of cardinality."""

import re

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import SparseVector

from tablelens.ml.dictionary import SparseEncoding, fit_dictionary, get_sparse_indices
from tablelens.operators import joins
from tests.support import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_high_cardinality_dictionary_is_fitted_saved_and_reused(
    spark, store, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(45_000).selectExpr(
        "id", "id % 2 AS side", "format_string('n%05d', least(id, 29999)) AS name"
    )
    store.write("dictionary", fit_dictionary(df, ["side", "name"]))
    encoded_df = SparseEncoding.from_table(store.read("dictionary")).transform(df)
    expected = [(id_, [id_ % 2, 2 + min(id_, 29_999)]) for id_ in range(45_000)]
    assert_rows_equal(encoded_df.select("id", get_sparse_indices("features")), expected)
    assert not re.search("Python|Arrow", get_physical_plan(encoded_df))


def test_vectors_omit_null_and_unseen_values_and_are_mllib_compatible(spark):
    schema = "label double, one string, blank string, other string"
    train_rows = [(0.0, "b", None, ""), (1.0, "B", None, "😀"), (1.0, None, None, "～")]
    dictionary_df = fit_dictionary(
        spark.createDataFrame(train_rows, schema), ["one", "blank", "other"]
    )
    encoder = SparseEncoding.from_table(dictionary_df)
    encoded_df = encoder.transform(
        spark.createDataFrame([*train_rows, (0.0, "b ", "new", None)], schema)
    )
    expected = [
        SparseVector(5, dict.fromkeys(indices, 1))
        for indices in ([1, 2], [0, 4], [3], [])
    ]
    assert [row.features for row in encoded_df.collect()] == expected
    assert [
        row.prediction
        for row in NaiveBayes().fit(encoded_df).transform(encoded_df).take(3)
    ] == [0, 1, 1]
