import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.imaging.pictures import AUGMENTATION_RANGES
from tablelens.plans.emotions import jobs, queries
from tablelens.sources.datasets import EMOTION_MODEL, FACE_BOXES, FACE_IMAGES
from tablelens.sources.inputs import Input
from tablelens.sources.tables import load
from tests import pictures
from tests.support import assert_rows_equal, to_sorted_pandas, table

PIXEL_GRID = np.stack(np.mgrid[:75, :75], axis=-1)


def decode_tensor(row) -> np.ndarray:
    return np.frombuffer(row.tensor, "<f4").reshape(75, 75, 3)


def test_preprocessed_images_match_reference(store, data_dir):
    expected, unreadable = [], []
    for row in table(data_dir, "face_images").to_pylist():
        if (image := pictures.rgb(row)) is None:
            unreadable.append((row["image_id"],))
            continue
        resized = pictures.resize_nearest(image)
        pixel_bytes = bytes(resized.ravel().tolist())
        channel_means = resized.mean(axis=(0, 1)) / 255
        expected.append(
            (
                row["image_id"],
                *channel_means,
                hashlib.sha256(pixel_bytes).hexdigest(),
                pixel_bytes,
            )
        )
    prepared_df = jobs.prepare_pictures(Input(FACE_IMAGES.path_in(data_dir)), store)
    assert_rows_equal(
        prepared_df.select(
            "image_id", "mean_r", "mean_g", "mean_b", "pixels_sha256", "pixels"
        ),
        expected,
    )
    assert_rows_equal(store.read("unreadable").select("image_id"), unreadable)


def test_cropped_faces_match_reference(store, data_dir):
    boxes = (
        table(data_dir, "face_boxes").sort_by([("box_index", "descending")]).to_pylist()
    )
    first_box_by_image = {box["image_id"]: box for box in boxes}
    faces = {
        image_id: (image_set, label, face)
        for image_id, (image_set, label, image) in pictures.labelled(data_dir).items()
        if (face := pictures.crop_image(image, first_box_by_image.get(image_id)))
        is not None
    }
    rows = jobs.crop_faces(
        Input(FACE_IMAGES.path_in(data_dir)), Input(FACE_BOXES.path_in(data_dir)), store
    ).collect()
    assert sorted(row.image_id for row in rows) == sorted(faces)
    for row in rows:
        image_set, label, face = faces[row.image_id]
        classes = sorted(
            {name for other_set, name, _ in faces.values() if other_set == image_set}
        )
        assert (row.class_index, row.one_hot) == (
            classes.index(label),
            [int(name == label) for name in classes],
        )
        assert (row.crop.h, row.crop.w) == face.shape[:2]
        expected = (
            pictures.sample_bilinear(
                face, (PIXEL_GRID + 0.5) * face.shape[:2] / 75 - 0.5
            )
            / 255
        )
        np.testing.assert_allclose(decode_tensor(row), expected, atol=1e-6)
        np.testing.assert_allclose(
            row.red_diagonal, expected[:, :, 0].diagonal(), atol=1e-12
        )
        assert row.mean_value == pytest.approx(expected.mean(), abs=1e-12)
    expected_counts = Counter(image_set for image_set, _, _ in faces.values())
    assert_rows_equal(
        store.read("picture_counts").select("image_set", "kept"),
        expected_counts.items(),
    )


def test_augmented_images_match_sampled_parameters(store, awkward_dir):
    train_images = pictures.labelled(awkward_dir, "trainset")
    rows = jobs.augment_pictures(
        Input(FACE_IMAGES.path_in(awkward_dir)), store
    ).collect()
    assert sorted(row.image_id for row in rows) == sorted(train_images)
    for row in rows:
        params = row.augmentation
        angle = math.radians(params.angle)
        shear = math.radians(params.shear)
        rotation_matrix = np.array(
            [[math.cos(angle), -math.sin(angle)], [math.sin(angle), math.cos(angle)]]
        )
        shear_matrix = np.array([[1, -math.sin(shear)], [0, math.cos(shear)]])
        coords = (PIXEL_GRID - 37) * [
            params.zoom_rows,
            params.zoom_cols,
        ] @ shear_matrix.T + [params.shift_rows, params.shift_cols]
        expected = (
            pictures.sample_bilinear(
                pictures.resize_nearest(train_images[row.image_id][2]),
                37 + coords @ rotation_matrix.T,
            )
            / 255
        )
        expected = expected[:, ::-1] if params.flipped else expected
        np.testing.assert_allclose(decode_tensor(row), expected, atol=1e-4)
        np.testing.assert_allclose(
            row.red_diagonal, expected[:, :, 0].diagonal(), atol=1e-4
        )


def test_augmentation_parameters_cover_ranges_and_are_uncorrelated(spark, sample_dir):
    params_pdf = to_sorted_pandas(queries.image_augment(spark, sample_dir), "image_id")[
        [*AUGMENTATION_RANGES, "flipped"]
    ]
    for name, (low, high) in AUGMENTATION_RANGES.items():
        counts, _ = np.histogram(params_pdf[name], 4, (low, high))
        assert counts.sum() == len(params_pdf) and counts.min() > len(params_pdf) / 6
    assert np.abs(params_pdf.corr() - np.eye(7)).max(axis=None) < 0.2


def test_evaluation_sample_is_class_balanced(store, sample_dir):
    model = pictures.ReferenceEmotionModel(sample_dir)
    test_images = pictures.labelled(sample_dir, "testset")
    image_source = Input(FACE_IMAGES.path_in(sample_dir))
    model_path = EMOTION_MODEL.path_in(sample_dir)
    rows = jobs.evaluate_on_sample(
        image_source, model_path, store, per_class=8
    ).collect()
    class_counts = Counter(label for _, label, _ in test_images.values())
    assert Counter(row.label for row in rows) == {
        label: min(8, n) for label, n in class_counts.items()
    }
    assert all(
        row.prediction == model.predict(test_images[row.image_id][2]) for row in rows
    )
    assert store.read("confusion_matrix").agg(F.sum("n_rows")).first()[0] == len(rows)
