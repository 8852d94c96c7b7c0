"""Emotion recognition queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from tablelens.functions.arrays import name_at
from tablelens.functions.numbers import format_percent
from tablelens.ml import metrics
from tablelens.ml.encoding import compute_class_weights
from tablelens.operators.sampling import assign_shuffled_batches
from tablelens.plans.emotions import faces, jobs
from tablelens.runtime import repartition_small_scan
from tablelens.sources.datasets import (
    EMOTION_MODEL,
    FACE_BOXES,
    FACE_IMAGES,
    FACE_UPLOADS,
)
from tablelens.sources.inputs import Input
from tablelens.sources.store import Store
from tablelens.sources.tables import load


def _load_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, FACE_IMAGES)


def _images_input(data_dir: str) -> Input:
    return Input(FACE_IMAGES.path_in(data_dir))


def emotion_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for the emotions in the training set."""
    class_weights = compute_class_weights(
        faces.get_training_images(_load_images(spark, data_dir)), "label"
    )
    return class_weights.selectExpr(
        "label", "class_index", "n_rows AS n_images", "weight"
    )


def image_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the images in a uniform model input format and return each image's channel means and hash."""
    prepared = jobs.prepare_pictures(_images_input(data_dir), Store(spark))
    return prepared.select("image_id", "mean_r", "mean_g", "mean_b", "pixels_sha256")


def face_crop_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a labelled dataset of face crops and return each crop's label, size and spot-check values."""
    cropped = jobs.crop_faces(
        _images_input(data_dir), Input(FACE_BOXES.path_in(data_dir)), Store(spark)
    )
    label_columns = ["image_id", "image_set", "label", "class_index", "one_hot"]
    return cropped.selectExpr(
        *label_columns,
        "crop.h AS crop_height",
        "crop.w AS crop_width",
        "mean_value",
        "red_diagonal"
    )


def image_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one epoch of augmented training images and return their augmentation parameters and spot-check values."""
    augmented = jobs.augment_pictures(_images_input(data_dir), Store(spark))
    return augmented.select("image_id", "augmentation.*", "mean_value", "red_diagonal")


def emotion_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the compact network, and return its test set predictions."""
    predictions = jobs.train_network(_images_input(data_dir), Store(spark))
    return predictions.selectExpr(
        "image_id", "label", "prediction AS predicted", "probabilities"
    )


def emotion_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test image's five nearest training images and k-NN prediction. Distance 0 indicates a duplicate."""
    return jobs.classify_by_neighbours(_images_input(data_dir), Store(spark))


def emotion_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write synthetic SMOTE images to balance the emotion classes and return each image's lineage and hash."""
    synthetic_df = jobs.oversample_pictures(_images_input(data_dir), Store(spark))
    lineage_columns = [
        "label",
        "synthetic_no",
        "image_id",
        "neighbour_id",
        (col("distance") / 255).alias("distance"),
        "gap",
    ]
    return synthetic_df.select(
        *lineage_columns, sha2("pixels", 256).alias("pixels_sha256")
    )


def emotion_sample_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplied model's predictions for a random sample of up to 100 test images per emotion."""
    predictions = jobs.evaluate_on_sample(
        _images_input(data_dir), EMOTION_MODEL.path_in(data_dir), Store(spark)
    )
    return predictions.selectExpr("image_id", "label", "prediction AS predicted")


def upload_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's predicted emotion, or the reason it could not be scored."""
    results = jobs.score_uploads(
        Input(FACE_UPLOADS.path_in(data_dir)),
        EMOTION_MODEL.path_in(data_dir),
        Store(spark),
    )
    return results.select("upload_id", "status", "emotion", "class_index", "confidence")


def emotion_explanation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the compact network, then use it to score and explain each upload."""
    uploads = Input(FACE_UPLOADS.path_in(data_dir))
    return jobs.train_and_explain(
        _images_input(data_dir), uploads, Store(spark), Store(spark)
    )
