"""End-to-end jobs for the emotion recognition pipeline."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, sha2
from pyspark.sql.types import StructType

from tablelens.functions.arrays import one_hot
from tablelens.functions.randomness import DEFAULT_SEED
from tablelens.imaging import pictures
from tablelens.imaging.network import ARCHITECTURES, Network
from tablelens.imaging.scoring import LinearPictureModel, PictureModel
from tablelens.imaging.training import Schedule, train
from tablelens.ml.encoding import compute_class_weights
from tablelens.ml.lsh import Accuracy
from tablelens.ml.metrics import accuracy_and_loss, classification_tables
from tablelens.operators.sampling import sample_per_group
from tablelens.plans.emotions import faces
from tablelens.runtime import materialize, repartition_small_scan
from tablelens.sources.datasets import (
    EMOTION_MODEL,
    FACE_BOXES,
    FACE_IMAGES,
    FACE_UPLOADS,
    LABEL_MAPS,
)
from tablelens.sources.files import read_files
from tablelens.sources.inputs import Input
from tablelens.sources.store import Store
from tablelens.sources.tables import create_literal_df, read_parquet

NETWORK_TABLE = "network"
EXPLANATION_SCHEMA = (
    "upload_id bigint, status string, emotion string, confidence double, "
    "probabilities array<double>, segments array<int>, weights array<double>"
)


def load_model(spark: SparkSession, location: str) -> PictureModel:
    """Load the network saved by `train_network` at ``location``, falling back to the linear model table there."""
    store = Store(spark, location)
    if store.versions(NETWORK_TABLE):
        return Network.from_table(store.read(NETWORK_TABLE))
    return LinearPictureModel.from_table(read_parquet(spark, location, EMOTION_MODEL))


def index_folder(folder: str, output: Store) -> DataFrame:
    """Write and return an index of a ``<set>/<label>/<file>`` directory tree with file labels, sizes and hashes."""
    return output.write("files", faces.index_files(read_files(output.spark, folder)))


def prepare_pictures(images: Input, output: Store) -> DataFrame:
    """Write and return valid images as 75 x 75 RGB. Unreadable images are listed separately with the failure reason."""
    images_df = images.read(FACE_IMAGES, output)
    prepared = pictures.preprocess_images(
        repartition_small_scan(pictures.filter_valid_images(images_df))
    ).withColumn("pixels_sha256", sha2("pixels", 256))
    unreadable = images_df.select(
        "image_id", "file_path", pictures.defect().alias("defect")
    ).filter(isnotnull("defect"))
    return output.write_all({"prepared": prepared, "unreadable": unreadable})[
        "prepared"
    ]


def crop_faces(images: Input, boxes: Input, output: Store) -> DataFrame:
    """Write the first detected face in each labelled image as a tensor, plus class weights and kept/dropped counts.

    Returns the cropped faces with their class index and one-hot encoded label.
    """
    labelled = pictures.labelled(images.read(FACE_IMAGES, output))
    detected = faces.with_first_detection(
        repartition_small_scan(pictures.filter_valid_images(labelled)),
        boxes.read(FACE_BOXES, output),
    )
    # Use zstd: Snappy has no entropy coding, so float data ends up about 50% larger.
    cropped = output.write(
        "faces", pictures.crop_to_tensor(detected), compression="zstd"
    )

    class_weights = compute_class_weights(cropped, "label", within=["image_set"])
    cropped_counts = class_weights.groupBy("image_set").agg(
        F.sum("n_rows").alias("kept")
    )
    counts = (
        labelled.groupBy("image_set")
        .count()
        .join(cropped_counts, "image_set", "left")
        .fillna(0)
    )
    counts = counts.selectExpr("image_set", "kept", "count - kept AS dropped")
    output.write_all({"classes": class_weights, "picture_counts": counts})
    indexed = cropped.join(broadcast(class_weights), ["image_set", "label"])
    return indexed.select(
        *cropped.columns,
        "class_index",
        one_hot("class_index", "n_classes").alias("one_hot")
    )


def augment_pictures(
    images: Input, output: Store, epoch: int = 1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write and return the training images with the augmentation used during the given training epoch."""
    train_df = repartition_small_scan(
        faces.get_training_images(images.read(FACE_IMAGES, output))
    )
    return output.write(
        "augmented", pictures.augment(train_df, "image_id", epoch, seed)
    )


def oversample_pictures(
    images: Input, output: Store, k: int = 5, accuracy: Accuracy = Accuracy()
) -> DataFrame:
    """Balance the training classes with SMOTE, for estimators that do not support class weights.

    Writes and returns the synthetic 75 x 75 RGB images, each with the IDs of its two source images.
    Also writes the number of original and synthetic images per class.
    """
    train_df = faces.get_training_images(images.read(FACE_IMAGES, output))
    synthetic_df = output.write(
        "blended_pictures", faces.blended_pictures(train_df, k, accuracy)
    )
    original_counts = train_df.groupBy("label").agg(count("*").alias("n_real"))
    synthetic_counts = synthetic_df.groupBy("label").agg(count("*").alias("n_blended"))
    output.write(
        "class_sizes", original_counts.join(synthetic_counts, "label", "left").fillna(0)
    )
    return synthetic_df


def train_network(
    images: Input,
    output: Store,
    architecture: Literal["compact", "full"] = "compact",
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Train a network on the training set, save it, and evaluate the saved model on the test set.

    Also writes the training curve, test accuracy and loss, confusion matrix and classification
    report. Rerunning with the same output location resumes training where it stopped, even
    mid-epoch. Returns the test predictions.
    """
    images_df = images.read(FACE_IMAGES, output)
    test_df = faces.get_test_images(images_df)
    trained_network, training_curve = train(
        faces.get_training_images(images_df),
        repartition_small_scan(test_df),
        ARCHITECTURES[architecture],
        schedule,
        output,
    )
    output.write_all(
        {
            NETWORK_TABLE: trained_network.to_table(output.spark),
            "training_curve": training_curve,
        }
    )

    network = load_model(output.spark, output.root)
    predictions = output.write(
        "test_predictions", faces.score_labelled(test_df, network)
    )
    metrics = {"test_metrics": accuracy_and_loss(predictions, network.classes)}
    output.write_all(metrics | classification_tables(predictions, network.classes))
    return predictions


def classify_by_neighbours(
    images: Input, output: Store, k: int = 5, accuracy: Accuracy = Accuracy()
) -> DataFrame:
    """Classify each test image by an approximate k-nearest-neighbour vote over the training set.

    Writes and returns each image's neighbours and prediction. Also writes the test images that
    duplicate a training image, because this data leakage inflates any model's test metrics.
    """
    images_df = images.read(FACE_IMAGES, output)
    predictions = faces.predict_knn(
        faces.get_test_images(images_df),
        faces.get_training_images(images_df),
        k,
        accuracy,
    )
    predictions = output.write("neighbour_votes", predictions)
    leaked_df = predictions.filter("get(distances, 0) = 0").selectExpr(
        "image_id", "label", "neighbour_ids[0] AS copy_of"
    )
    output.write("leaked_pictures", leaked_df)
    return predictions


def evaluate_on_sample(
    images: Input,
    model: str,
    output: Store,
    per_class: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate a model on a class-balanced random sample of the test set, so rare emotions get equal weight.

    Writes the confusion matrix and classification report, and returns the sample's predictions.
    """
    classifier = load_model(output.spark, model)
    test_df = faces.get_test_images(
        images.read(FACE_IMAGES, output), classifier.classes
    )
    sampled_ids = sample_per_group(
        test_df.select("image_id", "label"), "image_id", ["label"], per_class, seed
    )
    sample_df = test_df.join(
        broadcast(materialize(sampled_ids)), "image_id", "left_semi"
    )
    predictions = output.write(
        "sample_predictions", faces.score_labelled(sample_df, classifier)
    )
    output.write_all(classification_tables(predictions, classifier.classes))
    return predictions


def score_uploads(uploads: Input, model: str, output: Store) -> DataFrame:
    """Predict the emotion of the first face in each upload. Writes the results and their counts by status."""
    scored = faces.score_uploads(
        uploads.read(FACE_UPLOADS, output), load_model(output.spark, model)
    )
    return _publish_with_counts(scored, "upload_results", output)


def explain_uploads(
    uploads: Input, model: str, output: Store, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score each upload with any saved model and identify the ten face regions that most influence the prediction.

    Writes the results, including uploads that are unreadable or have no face, and their counts by status.
    """
    explanations = faces.explain_uploads(
        uploads.read(FACE_UPLOADS, output), load_model(output.spark, model), seed
    )
    return _publish_with_counts(
        explanations.select(StructType.fromDDL(EXPLANATION_SCHEMA).names),
        "explanations",
        output,
    )


def explain_by_regions(
    uploads: Input,
    label_maps: Input,
    model: str,
    output: Store,
    top: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Attribute each upload's predicted emotion to the regions of its label map and highlight the ``top`` regions.

    Writes and returns one row per upload and region. Uploads that are unreadable, have no face or
    lack a valid label map are written to a separate table.
    """
    uploads_with_maps = faces.with_label_maps(
        uploads.read(FACE_UPLOADS, output), label_maps.read(LABEL_MAPS, output)
    )
    uploads_with_maps = materialize(uploads_with_maps)
    tables = {
        "region_effects": faces.region_effects(
            repartition_small_scan(uploads_with_maps),
            load_model(output.spark, model),
            top,
            seed,
        ),
        "unexplained": uploads_with_maps.filter(col("status") != faces.SCORED).select(
            "upload_id", "status"
        ),
    }
    return output.write_all(tables)["region_effects"]


def train_and_explain(
    images: Input,
    uploads: Input,
    model: Store,
    output: Store,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Train the compact network, save it to the model store, and use the saved model to score and explain uploads.

    If the training set is empty, no model is trained and an empty explanations table is written.
    """
    if faces.get_training_images(images.read(FACE_IMAGES, model)).isEmpty():
        return _publish_with_counts(
            create_literal_df(output.spark, [], EXPLANATION_SCHEMA),
            "explanations",
            output,
        )
    train_network(images, model, schedule=schedule)
    return explain_uploads(uploads, model.root, output, schedule.seed)


def _publish_with_counts(
    results: DataFrame, table_name: str, output: Store
) -> DataFrame:
    stored_df = output.write(table_name, results)
    output.write(
        "status_counts", stored_df.groupBy("status").agg(count("*").alias("n_uploads"))
    )
    return stored_df
