"""Transformations on image DataFrames.

Validation, labelling, crop boxes and augmentation parameters are computed with Spark expressions.
Only the resampling itself runs in Python, and no transformation here shuffles pixel data.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import or_
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelens.functions.columns import (
    ColumnOrName,
    all_of,
    as_column,
    null_safe_isin,
    alias_all,
)
from tablelens.functions.randomness import DEFAULT_SEED, random_fraction
from tablelens.imaging.pixels import (
    CHANNEL_SLICES,
    as_rgb,
    decode,
    resize_bilinear,
    resize_nearest,
    warp,
)

IMAGE_COLUMNS = ("pixels", "height", "width", "bands")
TRAINING_SET, TEST_SET = "trainset", "testset"
IMAGES_PER_BATCH = 256

# The range of each augmentation: degrees for angle and shear, pixels for shifts, factors for zooms.
AUGMENTATION_RANGES = {
    "angle": (-15.0, 15.0),
    "shift_rows": (-7.5, 7.5),
    "shift_cols": (-7.5, 7.5),
    "shear": (-0.1, 0.1),
    "zoom_rows": (0.9, 1.1),
    "zoom_cols": (0.9, 1.1),
}

# A tensor is 75 x 75 x 3 little-endian float32 values in [0, 1]; the other two fields are for spot checks.
TENSOR_FIELDS = "tensor binary, mean_value double, red_diagonal array<double>"


def defect() -> Column:
    """Return the reason an image fails validation, or null if it is valid."""
    height, width = col("height"), col("width")
    expected_bytes = height.cast("double") * width * length("bands")
    return (
        when(~coalesce((height > 0) & (width > 0), lit(False)), "no size")
        .when(~null_safe_isin("bands", list(CHANNEL_SLICES)), "unknown bands")
        .when(
            ~octet_length("pixels").eqNullSafe(expected_bytes), "wrong number of bytes"
        )
    )


def filter_valid_images(images_df: DataFrame) -> DataFrame:
    return images_df.where(defect().isNull())


def labelled(
    files_df: DataFrame, image_sets: Sequence[str] = (TRAINING_SET, TEST_SET)
) -> DataFrame:
    """Keep rows whose ``file_path`` is ``<image_set>/<label>/<file>``, and add ``image_set`` and ``label``."""
    path = col("file_path")
    in_image_set = reduce(
        or_, (path.startswith(f"{image_set}/") for image_set in image_sets)
    )
    path_columns = {
        "image_set": get(split(path, "/"), 0),
        "label": get(split(path, "/"), 1),
    }
    return files_df.where(
        in_image_set & path.rlike(r"^[^/]+/[^/]+/[^/]+\z")
    ).withColumns(path_columns)


def clip_box(box: ColumnOrName) -> Column:
    """Clip a ``struct<x, y, w, h>`` to the image bounds. Return null if the result is empty or a field is null."""
    x, y, w, h = (as_column(box)[field].cast("bigint") for field in "xywh")
    left = greatest(x, lit(0))
    top = greatest(y, lit(0))
    right = least(x + w, col("width"))
    bottom = least(y + h, col("height"))
    clipped = struct(
        *alias_all({"x": left, "y": top, "w": right - left, "h": bottom - top})
    )
    is_valid = (
        all_of(field.isNotNull() for field in (x, y, w, h))
        & (right > left)
        & (bottom > top)
    )
    return when(is_valid, clipped.cast("struct<x:int,y:int,w:int,h:int>"))


def decode_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray | None]:
    """Yield each row's image, cropped if the batch has a ``crop`` column, or None if its pixels are null."""
    crops = (
        batch["crop"].to_pylist()
        if "crop" in batch.schema.names
        else [None] * batch.num_rows
    )
    # Converting via NumPy is several times faster, but would cast integer columns with nulls to float.
    columns = (batch[name] for name in IMAGE_COLUMNS)
    values = (
        column.to_pylist() if column.null_count else column.to_numpy(False).tolist()
        for column in columns
    )
    for crop, pixels, *shape in zip(crops, *values):
        image = None if pixels is None else decode(pixels, *shape)
        if image is not None and crop is not None:
            image = image[
                crop["y"] : crop["y"] + crop["h"], crop["x"] : crop["x"] + crop["w"]
            ]
        yield image


def map_images(
    images_df: DataFrame,
    func: Callable[..., tuple],
    result_ddl: str,
    arg_columns: Sequence[str] = (),
    dedup_key: str | None = None,
    batched: bool = False,
) -> DataFrame:
    """Apply ``func`` to each image and replace the image columns with its results, described by ``result_ddl``.

    ``func`` also receives the row's ``arg_columns`` values. Images must be valid or have null pixels,
    which produce null results. Output is emitted in small batches to bound task memory.
    With ``batched``, ``func`` takes one sequence per argument and returns a sequence of results.

    Rows with the same ``dedup_key`` are duplicates and produce one result. They are dropped within each
    batch first, and across batches after mapping, when rows hold a few numbers instead of an image.
    """
    result_schema = StructType.fromDDL(result_ddl)
    result_fields = to_arrow_schema(result_schema)
    passthrough = images_df.drop(*IMAGE_COLUMNS).schema

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            if dedup_key:
                input_batch = input_batch.take(
                    np.unique(input_batch[dedup_key], return_index=True)[1]
                )
            for start in range(0, input_batch.num_rows, IMAGES_PER_BATCH):
                batch = input_batch.slice(start, IMAGES_PER_BATCH)
                rows = list(
                    zip(
                        decode_batch(batch),
                        *(batch[name].to_pylist() for name in arg_columns),
                    )
                )
                non_null_rows = [row for row in rows if row[0] is not None]
                computed = iter(
                    func(*zip(*non_null_rows))
                    if batched and non_null_rows
                    else starmap(func, non_null_rows)
                )
                results = [
                    (None,) * len(result_fields) if row[0] is None else next(computed)
                    for row in rows
                ]
                columns = [
                    pa.array(values, field.type)
                    for field, values in zip(result_fields, zip(*results))
                ]
                yield pa.record_batch(
                    [*batch.select(passthrough.names).columns, *columns],
                    passthrough.names + result_fields.names,
                )

    mapped_df = images_df.mapInArrow(
        process_batches, StructType(passthrough.fields + result_schema.fields)
    )
    return mapped_df.dropDuplicates([dedup_key]) if dedup_key else mapped_df


def preprocess_images(images_df: DataFrame) -> DataFrame:
    """Convert valid images to 75 x 75 RGB and add their channel means, scaled to [0, 1].

    The result is also an image DataFrame. Dividing its bytes by 255 gives the model input
    losslessly, and they take a quarter of the space of floats.
    """

    def preprocess(image: np.ndarray) -> tuple:
        resized = resize_nearest(image)
        means = [plane.mean() / 255 for plane in resized.T]
        return (
            *resized.shape[:2],
            "RGB",
            as_rgb(resized).tobytes(),
            *np.broadcast_to(means, 3),
        )

    result_ddl = "height int, width int, bands string, pixels binary, mean_r double, mean_g double, mean_b double"
    return map_images(images_df, preprocess, result_ddl)


def _tensor_fields(image: np.ndarray) -> tuple:
    scaled = image / 255
    tensor = as_rgb(scaled.astype("<f4")).tobytes()
    return (
        tensor,
        scaled.mean(dtype=np.float64),
        scaled[:, :, 0].diagonal().astype(np.float64),
    )


def crop_to_tensor(images_df: DataFrame) -> DataFrame:
    """Convert each valid image's ``crop`` (see `clip_box`) to a tensor using bilinear resizing."""
    return map_images(
        images_df, lambda face: _tensor_fields(resize_bilinear(face)), TENSOR_FIELDS
    )


def sample_augmentation_params(
    key: str, epoch: ColumnOrName, seed: int = DEFAULT_SEED
) -> Column:
    """Sample a struct of independent, uniform `warp` parameters, deterministic for a given seed, epoch and key."""
    params = {
        name: low + (high - low) * random_fraction(seed, name, epoch, key)
        for name, (low, high) in AUGMENTATION_RANGES.items()
    }
    return struct(
        *alias_all(params),
        (random_fraction(seed, "flipped", epoch, key) < 0.5).alias("flipped"),
    )


def augment(
    images_df: DataFrame, key: str, epoch: int = 1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one randomly augmented tensor per valid image, with the sampled parameters in ``augmentation``."""

    def augment_image(image: np.ndarray, augmentation: dict) -> tuple:
        return _tensor_fields(warp(resize_nearest(image), **augmentation))

    with_params_df = images_df.withColumn(
        "augmentation", sample_augmentation_params(key, lit(epoch), seed)
    )
    return map_images(with_params_df, augment_image, TENSOR_FIELDS, ["augmentation"])
