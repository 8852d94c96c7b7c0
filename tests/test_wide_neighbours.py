"""Tests for the approximate nearest neighbour join, validated against exact distances."""

from collections import Counter

import numpy as np
import pytest
from tablelens.operators import joins
from tablelens.plans.emotions import jobs, queries
from tablelens.sources.datasets import FACE_IMAGES
from tablelens.sources.inputs import Input
from tests import pictures


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(
        (
            (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
        ).clip(0)
    )


def generate_manifold_points(num_points: int, seed: int = 0) -> np.ndarray:
    """Generate noisy points on a nonlinear 6-dimensional manifold embedded in 200 dimensions."""
    rng = np.random.default_rng(seed)
    return np.tanh(
        rng.normal(size=(num_points, 6)) @ rng.normal(size=(6, 200)) / 3
    ) + rng.normal(0, 0.02, (num_points, 200))


def test_knn_classifies_images_by_nearest_training_images(store, data_dir):
    train_set, test_set = (
        pictures.labelled(data_dir, image_set) for image_set in ("trainset", "testset")
    )
    vectors = [
        np.stack([pictures.resize_nearest(row[2]).ravel() for row in rows.values()])
        for rows in (test_set, train_set)
    ]
    exact_distances = dict(
        zip(test_set, distances(*(matrix.astype(float) for matrix in vectors)) / 255)
    )
    predictions = jobs.classify_by_neighbours(
        Input(FACE_IMAGES.path_in(data_dir)), store
    ).collect()
    in_top_k = []
    assert sorted(row.image_id for row in predictions) == sorted(test_set)
    for row in predictions:
        distance_by_id, votes = dict(
            zip(train_set, exact_distances[row.image_id])
        ), Counter(train_set[train_id][1] for train_id in row.neighbour_ids)
        assert row.distances == pytest.approx(
            [distance_by_id[train_id] for train_id in row.neighbour_ids], abs=1e-9
        )
        assert row.neighbour_ids == sorted(
            {*row.neighbour_ids},
            key=lambda train_id: (distance_by_id[train_id], train_id),
        )
        assert (row.label, row.predicted) == (
            test_set[row.image_id][1],
            max(sorted(votes), key=votes.get),
        )
        in_top_k += [
            distance <= sorted(distance_by_id.values())[4] + 1e-9
            for distance in row.distances
        ]
    assert len(in_top_k) == 5 * len(test_set) and np.mean(in_top_k) >= 0.9
    leaked_ids = {row.image_id for row in store.read("leaked_pictures").collect()}
    assert leaked_ids == {
        image_id for image_id in test_set if exact_distances[image_id].min() == 0
    }


def test_knn_returns_no_rows_for_empty_input(spark, empty_dir):
    assert queries.emotion_knn(spark, empty_dir).isEmpty()


def test_smote_balances_classes_by_interpolating_neighbours(store, sample_dir):
    train_set = pictures.labelled(sample_dir, "trainset")
    index_by_id = {image_id: index for index, image_id in enumerate(train_set)}
    labels = np.array([label for _, label, _ in train_set.values()])
    vectors = np.stack(
        [pictures.resize_nearest(image).ravel() for *_, image in train_set.values()]
    ).astype(float)
    within_class_distances = np.where(
        labels[:, None] == labels, distances(vectors, vectors), np.inf
    )
    synthetic_rows = jobs.oversample_pictures(
        Input(FACE_IMAGES.path_in(sample_dir)), store
    ).collect()
    in_top_k = []
    for row in synthetic_rows:
        base_idx = index_by_id[row.image_id]
        neighbour_idx = index_by_id[row.neighbour_id]
        assert (
            base_idx != neighbour_idx
            and labels[base_idx] == labels[neighbour_idx] == row.label
        )
        assert row.distance == pytest.approx(
            within_class_distances[base_idx, neighbour_idx]
        )
        expected_pixels = (1 - row.gap) * vectors[base_idx] + row.gap * vectors[
            neighbour_idx
        ]
        assert (
            np.abs(pictures.rgb(row.asDict()).ravel() - expected_pixels).max()
            <= 0.5 + 1e-9
        )
        in_top_k.append(
            within_class_distances[base_idx, neighbour_idx]
            <= np.sort(within_class_distances[base_idx])[5]
        )
    class_sizes = Counter(labels.tolist())
    expected = {
        (label, size, max(class_sizes.values()) - size)
        for label, size in class_sizes.items()
    }
    assert (
        set(map(tuple, store.read("class_sizes").collect())) == expected
        and np.mean(in_top_k) >= 0.9
    )


def test_smote_returns_no_rows_for_empty_input(spark, empty_dir):
    assert queries.emotion_smote(spark, empty_dir).isEmpty()
