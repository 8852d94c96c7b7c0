"""Prediction explanations over regions from an external image segmentation.

A label map assigns each pixel a region id: ``regions`` lists the ids in row-major order, for
``map_height`` rows and ``map_width`` columns. It is resized to cover the face image, so it can be any size.
Regions may be of any number and shape, and need not be connected.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, exists, isnull, lit

from tablelens.functions.randomness import DEFAULT_SEED, random_bits
from tablelens.imaging.pictures import map_images
from tablelens.imaging.pixels import resize_nearest
from tablelens.imaging.scoring import (
    PictureModel,
    draw_kept,
    model_input,
    segment_effects,
    with_prediction,
)

LABEL_MAP_COLUMNS = ("regions", "map_height", "map_width")
EFFECTS_SCHEMA = "probabilities array<double>, effects array<struct<region: int, n_pixels: int, weight: double>>"


def is_valid_label_map() -> Column:
    """Return whether a row's label map has positive dimensions and a non-null region id for every pixel."""
    height = col("map_height").cast("bigint")
    width = col("map_width")
    is_complete = (array_size("regions") == height * width) & ~exists("regions", isnull)
    return coalesce((height > 0) & (width > 0) & is_complete, lit(False))


def explain_regions(
    images_df: DataFrame,
    key: str,
    model: PictureModel,
    num_samples: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score valid images that have a label map and add the ``effects`` of all regions, by descending absolute weight.

    Each effect holds the ``region``, its ``n_pixels`` at the model input size, and its signed ``weight`` for
    the predicted class. Masked samples exist only within the task that processes the image.
    """

    def explain_image(
        image: np.ndarray, image_seed: int, regions: list[int], height: int, width: int
    ) -> tuple:
        resized_map = resize_nearest(np.reshape(regions, (height, width)))
        region_ids, segments, sizes = np.unique(
            resized_map, return_inverse=True, return_counts=True
        )
        keep_masks = draw_kept(image_seed, num_samples, len(region_ids))
        probabilities, weights = segment_effects(
            model, model_input(image), keep_masks, segments
        )
        order = np.argsort(-np.abs(weights), kind="stable")
        return probabilities, list(
            zip(*(values[order].tolist() for values in (region_ids, sizes, weights)))
        )

    seeded_df = images_df.withColumn("_seed", random_bits(seed, "masks", key))
    explained_df = map_images(
        seeded_df, explain_image, EFFECTS_SCHEMA, ["_seed", *LABEL_MAP_COLUMNS]
    )
    return with_prediction(
        explained_df.drop("_seed", *LABEL_MAP_COLUMNS), model.classes
    )
