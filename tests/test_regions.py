"""Tests for model explanations based on user-supplied segmentation label maps."""

import numpy as np
import pytest
from tablelens.plans.emotions import jobs
from tablelens.sources.datasets import EMOTION_MODEL, FACE_UPLOADS, LABEL_MAPS
from tablelens.sources.inputs import Input
from tests import pictures

ROWS, COLUMNS = np.indices((75, 75))
# Concentric rings around an off-centre point. Diagonal stripes split the outer rings into disconnected regions.
RING_LABEL_MAP = np.hypot(ROWS - 30, COLUMNS - 45).astype(int) // 12
IRREGULAR_LABEL_MAP = 100 * RING_LABEL_MAP - 7 * (RING_LABEL_MAP > 1) * (
    (ROWS + COLUMNS) // 9 % 3
)


def test_upsamples_small_label_maps_and_reports_uploads_without_valid_map(
    spark, store, data_dir
):
    statuses = {
        upload_id: status
        for upload_id, (_, status, _) in pictures.extract_upload_faces(data_dir).items()
    }
    missing_map_id, invalid_map_id, *valid_ids = [
        upload_id for upload_id, status in statuses.items() if status == "scored"
    ]
    label_maps = [
        (upload_id, 5, 5, list(range(25)))
        for upload_id in [*valid_ids, valid_ids[0], -12345]
    ]
    label_maps += [
        (invalid_map_id, 2, 2, [1, 2, 3]),
        (invalid_map_id, 1, 2, [1, None]),
        (invalid_map_id, 0, 0, []),
        (invalid_map_id, None, 1, None),
    ]
    label_maps = Input(
        store.write_folder("maps", spark.createDataFrame(label_maps, LABEL_MAPS.ddl))
    )
    uploads = Input(FACE_UPLOADS.path_in(data_dir))
    model_path = EMOTION_MODEL.path_in(data_dir)
    region_rows = (
        jobs.explain_by_regions(uploads, label_maps, model_path, store)
        .orderBy("rank")
        .collect()
    )

    assert len(region_rows) == 25 * len(valid_ids) and {
        row.n_pixels for row in region_rows
    } == {225}
    for grid_row in jobs.explain_uploads(uploads, model_path, store).collect():
        if grid_row.upload_id in valid_ids:
            highlighted = [
                row
                for row in region_rows
                if row.upload_id == grid_row.upload_id and row.highlighted
            ]
            assert [
                row.region for row in highlighted
            ] == grid_row.segments and highlighted[0].emotion == grid_row.emotion
            assert [row.weight for row in highlighted] == pytest.approx(
                grid_row.weights
            )
    unexplained = {
        upload_id: status
        for upload_id, status in statuses.items()
        if status != "scored"
    }
    assert dict(store.read("unexplained").collect()) == unexplained | {
        missing_map_id: "no_map",
        invalid_map_id: "no_map",
    }
