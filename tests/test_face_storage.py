from pathlib import Path

from tablelens.plans.emotions import jobs
from tablelens.sources.datasets import FACE_BOXES, FACE_IMAGES
from tablelens.sources.inputs import Input


def test_stored_faces_are_under_a_third_of_raw_tensor_size(store, sample_dir):
    faces_df = jobs.crop_faces(
        Input(FACE_IMAGES.path_in(sample_dir)),
        Input(FACE_BOXES.path_in(sample_dir)),
        store,
    )
    stored_bytes = sum(
        file.stat().st_size for file in Path(store.path("faces")).rglob("*.parquet")
    )
    assert 0 < stored_bytes < faces_df.count() * 75 * 75 * 3 * 4 / 3
