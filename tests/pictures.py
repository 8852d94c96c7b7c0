"""Slow reference implementations of the image operations, used to test the optimised versions."""

import re

import numpy as np

from tests.support import table


def rgb(row: dict) -> np.ndarray | None:
    height, width, bands, pixels = (
        row[name] for name in ("height", "width", "bands", "pixels")
    )
    if None in (height, width, pixels) or bands not in ("L", "RGB", "BGR", "RGBA"):
        return None
    if min(height, width) <= 0 or len(pixels) != height * width * len(bands):
        return None
    channels = [0 if bands == "L" else bands.index(colour) for colour in "RGB"]
    return np.array(list(pixels)).reshape(height, width, -1)[:, :, channels]


def crop_image(image: np.ndarray, box: dict | None) -> np.ndarray | None:
    if box is None or None in box.values():
        return None
    rows = [
        row for row in range(image.shape[0]) if box["y"] <= row < box["y"] + box["h"]
    ]
    columns = [
        column
        for column in range(image.shape[1])
        if box["x"] <= column < box["x"] + box["w"]
    ]
    return image[np.ix_(rows, columns)] if rows and columns else None


def resize_nearest(image: np.ndarray) -> np.ndarray:
    return image[
        np.ix_(
            *(
                [(2 * i + 1) * size // 150 for i in range(75)]
                for size in image.shape[:2]
            )
        )
    ]


def sample_bilinear(image: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Interpolate the image at a 75 x 75 x 2 array of positions by summing over all pixels with triangular weights."""
    row_weights, column_weights = (
        np.maximum(
            0,
            1
            - np.abs(
                positions[..., axis].clip(0, size - 1).reshape(-1, 1) - np.arange(size)
            ),
        )
        for axis, size in enumerate(image.shape[:2])
    )
    return (
        (np.tensordot(row_weights, image, 1) * column_weights[..., None])
        .sum(axis=1)
        .reshape(75, 75, 3)
    )


def labelled(
    data_dir: str, split_pattern: str = "trainset|testset"
) -> dict[int, tuple[str, str, np.ndarray]]:
    images_by_id = {}
    for row in table(data_dir, "face_images").to_pylist():
        path_match = re.fullmatch(f"({split_pattern})/([^/]+)/[^/]+", row["file_path"])
        image = rgb(row)
        if path_match and image is not None:
            images_by_id[row["image_id"]] = *path_match.groups(), image
    return images_by_id


class ReferenceEmotionModel:
    def __init__(self, data_dir: str):
        params = table(data_dir, "emotion_model").sort_by("class_name").to_pydict()
        self.classes = params["class_name"]
        self.biases = np.array(params["bias"])
        self.weights = np.array(params["weights"])

    def probabilities(self, image: np.ndarray) -> np.ndarray:
        logits = self.weights @ resize_nearest(image).ravel() / 255 + self.biases
        return np.exp(logits - np.logaddexp.reduce(logits))

    def predict(self, image: np.ndarray) -> str:
        return self.classes[self.probabilities(image).argmax()]


def extract_upload_faces(
    data_dir: str,
) -> dict[int, tuple[dict, str, np.ndarray | None]]:
    """Return (row, status, cropped face) for each upload, keyed by upload ID."""
    uploads_by_id = {}
    for row in table(data_dir, "face_uploads").to_pylist():
        image = rgb(row)
        face = None if image is None else crop_image(image, (row["faces"] or [None])[0])
        status = (
            "unreadable" if image is None else "no_face" if face is None else "scored"
        )
        uploads_by_id[row["upload_id"]] = row, status, face
    return uploads_by_id
