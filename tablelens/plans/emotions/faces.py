"""Image selection and face cropping for model input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    sha2,
    struct,
    transform,
    when,
)

from tablelens.functions.arrays import array_mode
from tablelens.functions.randomness import DEFAULT_SEED
from tablelens.imaging import pictures
from tablelens.imaging.pixels import IMAGE_SIZE, pack_image, unpack
from tablelens.imaging.regions import (
    LABEL_MAP_COLUMNS,
    explain_regions,
    is_valid_label_map,
)
from tablelens.imaging.scoring import PictureModel, explain, score
from tablelens.ml.encoding import compute_class_weights
from tablelens.ml.lsh import Accuracy, with_approximate_neighbours
from tablelens.ml.oversampling import synthetic_rows
from tablelens.operators.joins import join_lookup
from tablelens.runtime import materialize, repartition_small_scan

SCORED = "scored"


def get_training_images(images: DataFrame) -> DataFrame:
    return pictures.filter_valid_images(
        pictures.labelled(images, [pictures.TRAINING_SET])
    )


def get_test_images(
    images: DataFrame, classes: tuple[str, ...] | None = None
) -> DataFrame:
    """Return the valid test images, optionally filtered to the given classes."""
    test_images = pictures.filter_valid_images(
        pictures.labelled(images, [pictures.TEST_SET])
    )
    return (
        test_images
        if classes is None
        else test_images.filter(col("label").isin(*classes))
    )


def score_labelled(labelled_images: DataFrame, model: PictureModel) -> DataFrame:
    return score(
        repartition_small_scan(
            labelled_images.select("image_id", "label", *pictures.IMAGE_COLUMNS)
        ),
        model,
    )


def index_files(files: DataFrame) -> DataFrame:
    """List the files in label directories with their class index within the image set and a SHA-256 content hash.

    Classes are derived from the file listing alone, so each file is read only once.
    """
    files = pictures.labelled(files)
    classes = compute_class_weights(files, "label", within=["image_set"])
    digest = sha2("content", 256).alias("content_sha256")
    indexed = files.join(broadcast(classes), ["image_set", "label"])
    return indexed.select(
        "file_path", "image_set", "label", "class_index", "n_bytes", digest
    )


def with_first_detection(images: DataFrame, boxes: DataFrame) -> DataFrame:
    """Add the first bounding box, clipped to the image, as ``crop``; drop images with a missing or empty crop."""
    first_boxes = boxes.groupBy("image_id").agg(
        min_by(struct("x", "y", "w", "h"), "box_index").alias("crop")
    )
    detected = join_lookup(
        images, first_boxes.filter(isnotnull("image_id")), ["image_id"], "inner"
    )
    return detected.withColumn("crop", pictures.clip_box("crop")).filter(
        isnotnull("crop")
    )


def classify_upload_status(uploads: DataFrame) -> DataFrame:
    """Add a ``status`` (``unreadable``, ``no_face`` or ``scored``) and the first face's bounding box as ``crop``.

    Pixels are set to null for ``unreadable`` and ``no_face`` uploads, so they pass through scoring unchanged.
    """
    cropped = uploads.withColumn("crop", pictures.clip_box(get("faces", 0))).drop(
        "faces"
    )
    status = (
        when(pictures.defect().isNotNull(), "unreadable")
        .when(isnull("crop"), "no_face")
        .otherwise(SCORED)
    )
    return cropped.withColumn("status", status).withColumn(
        "pixels", when(col("status") == SCORED, col("pixels"))
    )


def score_uploads(uploads: DataFrame, model: PictureModel) -> DataFrame:
    """Score a batch or streaming DataFrame of uploads, deduplicated by ``upload_id``."""
    scored = score(
        classify_upload_status(repartition_small_scan(uploads)),
        model,
        once_per="upload_id",
    )
    return scored.withColumnRenamed("prediction", "emotion").drop("crop")


def explain_uploads(
    uploads: DataFrame, model: PictureModel, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score uploads as in `score_uploads`, adding each face's most influential ``segments`` and their ``weights``."""
    explained = explain(
        classify_upload_status(repartition_small_scan(uploads)),
        "upload_id",
        model,
        seed=seed,
    )
    return explained.withColumnRenamed("prediction", "emotion").drop("crop")


def with_label_maps(uploads: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Apply `classify_upload_status`, deduplicate by ``upload_id`` and join each upload's label map.

    Uploads with a face but no valid map get the status ``no_map``. If an upload has several
    valid maps, the one whose region list sorts first is used.
    """
    selected_maps = (
        label_maps.filter(is_valid_label_map())
        .groupBy("upload_id")
        .agg(F.min(struct(*LABEL_MAP_COLUMNS)).alias("map"))
    )
    deduplicated = classify_upload_status(uploads).dropDuplicates(["upload_id"])
    joined = deduplicated.join(
        selected_maps.select("upload_id", "map.*"), "upload_id", "left"
    )
    is_missing_map = (col("status") == SCORED) & isnull("regions")
    return joined.withColumn(
        "status", when(is_missing_map, "no_map").otherwise(col("status"))
    )


def region_effects(
    uploads_with_maps: DataFrame,
    model: PictureModel,
    top_n: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per region of each scored face, ranked by its contribution for or against the predicted emotion."""
    explained = explain_regions(
        uploads_with_maps.filter(col("status") == SCORED), "upload_id", model, seed=seed
    )
    regions = explained.select(
        "upload_id", "prediction", posexplode("effects").alias("index", "effect")
    )
    effect_exprs = [
        "effect.n_pixels",
        "effect.weight",
        "index + 1 AS rank",
        f"index < {top_n:d} AS highlighted",
    ]
    return regions.selectExpr(
        "upload_id", "effect.region", "prediction AS emotion", *effect_exprs
    )


def predict_knn(
    test_images: DataFrame,
    training_images: DataFrame,
    k: int = 5,
    accuracy: Accuracy = Accuracy(),
) -> DataFrame:
    """Classify test images by majority vote of their ``k`` approximate nearest training images in model input space."""
    neighbours = with_approximate_neighbours(
        _to_packed_vectors(test_images),
        _to_packed_vectors(training_images),
        k,
        "image_id",
        ["label"],
        accuracy,
        unpack,
    )
    return neighbours.select(
        "image_id",
        "label",
        col("neighbours.neighbour_id").alias("neighbour_ids"),
        transform("neighbours.distance", lambda raw_distance: raw_distance / 255).alias(
            "distances"
        ),
        array_mode("neighbours.label").alias("predicted"),
    )


def blended_pictures(
    training_images: DataFrame, k: int = 5, accuracy: Accuracy = Accuracy()
) -> DataFrame:
    """Generate synthetic images to balance the classes (SMOTE).

    Each image interpolates between a training image and one of its ``k`` nearest neighbours.
    """
    synthetic_images = synthetic_rows(
        _to_packed_vectors(training_images), k, "image_id", accuracy, unpack
    )
    synthetic_images = synthetic_images.withColumnRenamed("features", "pixels")
    return synthetic_images.withColumns(
        {"height": lit(IMAGE_SIZE), "width": lit(IMAGE_SIZE), "bands": lit("RGB")}
    )


def _to_packed_vectors(labelled_images: DataFrame) -> DataFrame:
    """Convert images to packed feature vectors; expanding them to model input size first would inflate every shuffle."""
    images = repartition_small_scan(
        labelled_images.select("image_id", "label", *pictures.IMAGE_COLUMNS)
    )
    return materialize(
        pictures.map_images(
            images, lambda image: (pack_image(image),), "features binary"
        )
    )
