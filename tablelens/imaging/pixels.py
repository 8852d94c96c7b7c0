"""Image resampling in NumPy. Arrays are height x width x channels; greyscale keeps one channel until `as_rgb`."""

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np

IMAGE_SIZE = 75
MODEL_SHAPE = (IMAGE_SIZE, IMAGE_SIZE, 3)
# Small enough that the sampling coordinates for a whole batch fit in one CPU core's cache.
WARP_BATCH_SIZE = 4

# Selects the greyscale channel, or the red, green and blue channels, from the stored bands.
CHANNEL_SLICES = {
    "L": slice(1),
    "RGB": slice(3),
    "BGR": slice(None, None, -1),
    "RGBA": slice(3),
}


def decode(pixels: bytes, height: int, width: int, bands: str) -> np.ndarray:
    return np.frombuffer(pixels, np.uint8).reshape(height, width, len(bands))[
        :, :, CHANNEL_SLICES[bands]
    ]


def as_rgb(image: np.ndarray) -> np.ndarray:
    return np.dstack([image] * 3) if image.shape[2] == 1 else image


@lru_cache(maxsize=4096)
def _nearest_source_indices(size: int) -> np.ndarray:
    return (2 * np.arange(IMAGE_SIZE) + 1) * size // (2 * IMAGE_SIZE)


def resize_nearest(image: np.ndarray) -> np.ndarray:
    """Resize to the model input size using nearest-neighbour sampling at pixel centres."""
    rows, columns = map(_nearest_source_indices, image.shape[:2])
    if len(image) < IMAGE_SIZE:
        return image.take(columns, axis=1).take(rows, axis=0)
    return image.take(rows, axis=0).take(columns, axis=1)


def pack_image(image: np.ndarray) -> bytes:
    """Serialize an image as a shape header plus the pixels `resize_nearest` would sample, without upsampling."""
    for axis, size in enumerate(image.shape[:2]):
        image = (
            image.take(_nearest_source_indices(size), axis)
            if size > IMAGE_SIZE
            else image
        )
    return bytes(image.shape) + image.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize the output of `pack_image` into a flat uint8 array of model input."""
    return as_rgb(
        resize_nearest(np.frombuffer(packed, np.uint8, offset=3).reshape(*packed[:3]))
    ).ravel()


def resize_bilinear(image: np.ndarray) -> np.ndarray:
    """Resize to the model input size using bilinear interpolation, without rounding."""
    rows, columns = (
        (np.arange(IMAGE_SIZE) + 0.5) * size / IMAGE_SIZE - 0.5
        for size in image.shape[:2]
    )
    return _interpolate(image, rows[:, None], columns[None, :])


def warp(
    image: np.ndarray,
    angle: float,
    shift_rows: float,
    shift_cols: float,
    shear: float,
    zoom_rows: float,
    zoom_cols: float,
    flipped: bool,
) -> np.ndarray:
    """Zoom, shear, shift and rotate a model-sized image about its centre, then flip if set. Angles are in degrees."""
    angle, shear = np.radians([angle, shear])
    rotation = np.array(
        [[np.cos(angle), -np.sin(angle)], [np.sin(angle), np.cos(angle)]]
    )
    shear_matrix = np.array([[1, -np.sin(shear)], [0, np.cos(shear)]])
    affine = np.column_stack(
        [shear_matrix * [zoom_rows, zoom_cols], [shift_rows, shift_cols]]
    )
    centre = (IMAGE_SIZE - 1) / 2
    offsets = np.arange(IMAGE_SIZE, dtype=np.float32) - centre
    row_offsets = offsets[:, None]
    col_offsets = offsets[None, ::-1] if flipped else offsets[None, :]
    rows, columns = (
        a * row_offsets + (b * col_offsets + (c + centre))
        for a, b, c in (rotation @ affine).tolist()
    )
    return _interpolate(image, rows, columns)


def build_affine_matrices(params: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build each image's 2 x 3 affine matrix, equivalent to `warp`'s. Arrays in ``params`` have one value per image."""
    angle = np.radians(params["angle"])
    shear = np.radians(params["shear"])
    row_coeffs = np.array(
        [
            params["zoom_rows"],
            -np.sin(shear) * params["zoom_cols"],
            params["shift_rows"],
        ]
    )
    col_coeffs = np.array(
        [
            np.zeros_like(shear),
            np.cos(shear) * params["zoom_cols"],
            params["shift_cols"],
        ]
    )
    cos, sin = np.cos(angle), np.sin(angle)
    matrices = np.array(
        [cos * row_coeffs - sin * col_coeffs, sin * row_coeffs + cos * col_coeffs]
    )
    matrices[:, 1] *= np.where(params["flipped"], -1, 1)
    matrices[:, 2] += (IMAGE_SIZE - 1) / 2
    return matrices.astype(np.float32).transpose(2, 0, 1)


def resize_and_warp(
    images: Sequence[np.ndarray], matrices: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Apply a vectorized `resize_nearest` and `warp` to uint8 images with the same number of channels.

    ``matrices`` comes from `build_affine_matrices`. For each batch, yields its slice of ``images``
    and the warped values as channels x images x height x width.
    """
    packed_channels, rows = _pack_pixel_deltas(images)
    a, b, c = matrices.T[..., None]
    offsets = np.arange(IMAGE_SIZE, dtype=np.float32) - (IMAGE_SIZE - 1) / 2
    # Each source coordinate is a row term plus a column term; a matrix product is the fastest way to add them.
    row_terms = np.ones((2, len(rows), IMAGE_SIZE, 2), np.float32)
    col_terms = np.ones((2, len(rows), 2, IMAGE_SIZE), np.float32)
    row_terms[..., 0], col_terms[:, :, 1] = a * offsets, b * offsets + c

    image_offsets = (
        np.arange(WARP_BATCH_SIZE, dtype=np.float32) * rows.shape[1] * IMAGE_SIZE
    ).repeat(IMAGE_SIZE**2)
    for start in range(0, len(rows), WARP_BATCH_SIZE):
        batch_slice = slice(start, start + WARP_BATCH_SIZE)
        coords = (row_terms[:, batch_slice] @ col_terms[:, batch_slice]).reshape(2, -1)
        corner, left = floored = np.floor(coords.clip(0, IMAGE_SIZE - 1, out=coords))
        coords -= floored
        corner *= IMAGE_SIZE
        corner += left
        corner += image_offsets[: len(corner)]
        flat_indices, (row_frac, col_frac) = (
            corner.astype(np.int32).astype(np.intp),
            coords,
        )
        warped = np.empty((len(packed_channels), len(flat_indices)), np.float32)
        for channel, values in zip(packed_channels, warped):
            resized = channel.take(rows[batch_slice], axis=0).ravel()
            gathered = floored.view(np.uint32)
            resized.take(flat_indices, out=gathered[0], mode="wrap")
            resized[IMAGE_SIZE:].take(flat_indices, out=gathered[1], mode="wrap")
            upper, lower = interpolated = (gathered << 16).view(np.float32)
            interpolated *= col_frac
            gathered &= 0xFFFF0000
            interpolated += gathered.view(np.float32)
            lower -= upper
            lower *= row_frac
            np.add(lower, upper, out=values)
        yield batch_slice, warped.reshape(
            len(packed_channels), -1, IMAGE_SIZE, IMAGE_SIZE
        )


def _pack_pixel_deltas(images: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return all images' bit-packed rows per channel at the model width, and the row indices that resize each height.

    Each uint32 holds a pixel in its high 16 bits and the delta to the next pixel in its low 16 bits, so one
    lookup fetches both. Each is the upper half of a float32, which represents integers up to 256 exactly.
    An image's last row index is repeated so that every pixel has a neighbour below it.
    """
    downsampled = [
        (
            img.take(_nearest_source_indices(len(img)), axis=0)
            if len(img) > IMAGE_SIZE
            else img
        )
        for img in images
    ]
    stacked = np.concatenate(
        [img.take(_nearest_source_indices(img.shape[1]), axis=1) for img in downsampled]
    )
    values = stacked.transpose(2, 0, 1).astype(np.float32, order="C").ravel()
    packed = values.view(np.uint32)
    deltas = (values[1:] - values[:-1]).view(np.uint32)
    deltas >>= 16
    packed[:-1] |= deltas
    heights = np.array(list(map(len, downsampled)))
    rows = (
        np.array([_nearest_source_indices(len(img)) for img in downsampled])
        + (heights.cumsum() - heights)[:, None]
    )
    return packed.reshape(-1, len(stacked), IMAGE_SIZE), np.hstack([rows, rows[:, -1:]])


def _interpolate(
    image: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Interpolate bilinearly at fractional coordinates, which are clamped to the image bounds."""
    height, width, channels = image.shape
    rows = rows.clip(0, height - 1)
    columns = columns.clip(0, width - 1)
    top, left = np.floor(rows), np.floor(columns)
    row_frac, col_frac = rows - top, columns - left
    corner = (top.astype(np.int32) * width + left.astype(np.int32)).astype(np.intp)
    # Pixels past the edge always get weight 0, so they do not affect the result.
    planes = np.zeros((channels, (height + 1) * width + 1), rows.dtype)
    planes[:, : height * width] = image.reshape(-1, channels).T

    def interpolate_row(offset: int) -> np.ndarray:
        first, second = (
            planes[:, start:].take(corner, axis=1) for start in (offset, offset + 1)
        )
        return first + (second - first) * col_frac

    upper = interpolate_row(0)
    return (upper + (interpolate_row(width) - upper) * row_frac).transpose(1, 2, 0)
