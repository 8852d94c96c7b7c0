"""Test that batch preprocessing of training images matches per-image preprocessing."""

import gc
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tablelens.imaging.pictures import AUGMENTATION_RANGES, decode_batch


def generate_random_batch(shapes, rng):
    rows = []
    for height, width, bands in shapes:
        augmentation = {
            name: rng.uniform(*bounds) for name, bounds in AUGMENTATION_RANGES.items()
        }
        image = {
            "pixels": rng.bytes(height * width * len(bands)),
            "height": height,
            "width": width,
            "bands": bands,
        }
        rows.append(
            image | {"augmentation": augmentation | {"flipped": rng.random() < 0.5}}
        )
    return pa.RecordBatch.from_pylist(rows)


def test_decode_batch_handles_null_rows():
    rows = [{"pixels": bytes([7, 8]), "height": 1, "width": 2, "bands": "L"}, {}]
    valid_image, null_image = decode_batch(pa.RecordBatch.from_pylist(rows))
    assert valid_image.tolist() == [[[7], [8]]] and null_image is None
