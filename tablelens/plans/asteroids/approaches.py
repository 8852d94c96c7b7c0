"""Build labelled, standardised feature rows from asteroid approaches."""

from collections.abc import Callable
from dataclasses import asdict, astuple, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, least, lit, when

from tablelens.functions.columns import all_of, number
from tablelens.functions.numbers import is_finite
from tablelens.functions.randomness import DEFAULT_SEED
from tablelens.ml.classifiers import (
    MAX_FIT_ROWS,
    Classifier,
    LogisticClassifier,
    fit_logistic,
    with_decision,
)
from tablelens.ml.forests import ForestScorer, ForestSetting, fit_covering_forest
from tablelens.ml.oversampling import balanced_sample
from tablelens.ml.saving import load_classifier, save_classifier
from tablelens.ml.scaling import StandardScaler
from tablelens.operators.aggregates import value_counts
from tablelens.operators.sampling import with_exact_split
from tablelens.sources.store import Store
from tablelens.sources.tables import create_literal_df

FEATURES = (
    "est_diameter_min",
    "est_diameter_max",
    "relative_velocity",
    "miss_distance",
    "absolute_magnitude",
)
CLASSES = ("0", "1")


def has_finite_features() -> Column:
    return coalesce(all_of(map(is_finite, FEATURES)), lit(False))


def filter_scorable(approaches: DataFrame) -> DataFrame:
    """Keep approaches with finite features and add ``label``: 1 for hazardous, 0 for harmless, or null."""
    return approaches.filter(has_finite_features()).withColumn(
        "label", col("hazardous").cast("int")
    )


def filter_trainable(approaches: DataFrame) -> DataFrame:
    """Keep approaches with finite features and a non-null label."""
    return filter_scorable(approaches.filter(isnotnull("hazardous")))


def build_feature_rows(
    df: DataFrame, scaler: StandardScaler, *extra_cols: str
) -> DataFrame:
    return df.select(
        "row_id", *extra_cols, "label", scaler.features().alias("features")
    )


def standardised(df: DataFrame) -> DataFrame:
    """Fit a scaler on ``df`` and return its standardised feature rows."""
    return build_feature_rows(df, StandardScaler.fit(df, FEATURES))


def class_shares(approaches: DataFrame) -> DataFrame:
    """Return the row count and share of each ``kind``: hazardous, harmless, unmeasured or unlabelled."""
    kind = (
        when(~has_finite_features(), "unmeasured")
        .when(isnull("hazardous"), "unlabelled")
        .when(col("hazardous"), "hazardous")
        .otherwise("harmless")
    )
    return value_counts(approaches.select(kind.alias("kind")), ["kind"]).selectExpr(
        "value AS kind", "n_rows", "share"
    )


@dataclass(frozen=True)
class HoldoutSplit:
    """Feature rows with an 80/20 train/test ``split``. The scaler is fitted on the training set only."""

    rows: DataFrame
    scaler: StandardScaler

    @classmethod
    def of(cls, approaches: DataFrame, seed: int = DEFAULT_SEED) -> Self:
        split_df = with_exact_split(filter_trainable(approaches), "row_id", seed=seed)
        scaler = StandardScaler.fit(split_df.filter(col("split") == "train"), FEATURES)
        return cls(build_feature_rows(split_df, scaler, "split"), scaler)

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(col("split") == "train").drop("split")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("split") == "test").drop("split")


@dataclass(frozen=True)
class HazardModel:
    """A logistic regression model and its scaler. Scores are null unless the training data had both classes."""

    scaler: StandardScaler
    classifier: LogisticClassifier | None

    @classmethod
    def fit(cls, approaches: DataFrame) -> Self:
        train_df = filter_trainable(approaches)
        scaler = StandardScaler.fit(train_df, FEATURES)
        classifier = fit_logistic(build_feature_rows(train_df, scaler))
        return cls(
            scaler, classifier if isinstance(classifier, LogisticClassifier) else None
        )

    def probability(self) -> Column:
        """Return the probability that a raw approach is hazardous, or null if any feature is missing or non-finite."""
        if self.classifier is None:
            return number(None)
        return when(
            has_finite_features(), self.classifier.probability(self.scaler.features())
        )

    def save(self, store: Store) -> None:
        """Save the model. The coefficients are written last, so their presence marks a completed save."""
        store.write("hazard_scaling", self.scaler.to_table(store.spark))
        rows = (
            [(self.classifier.weights, self.classifier.intercept)]
            if self.classifier
            else []
        )
        store.write(
            "hazard_coefficients",
            create_literal_df(
                store.spark, rows, "weights array<double>, intercept double"
            ),
        )

    @staticmethod
    def is_saved(store: Store) -> bool:
        return bool(store.versions("hazard_coefficients"))

    @classmethod
    def load(cls, store: Store) -> Self:
        row = store.read("hazard_coefficients").first()
        classifier = row and LogisticClassifier(tuple(row.weights), row.intercept)
        return cls(StandardScaler.from_table(store.read("hazard_scaling")), classifier)


@dataclass(frozen=True)
class TunedForest:
    """A random forest with its selected hyperparameters and feature scaler.

    If ``is_blank`` is set, the training data was empty and all scores are null.
    """

    scaler: StandardScaler
    setting: ForestSetting
    forest: Classifier
    is_blank: bool = False

    @classmethod
    def fit(
        cls,
        approaches: DataFrame,
        params: ForestSetting,
        max_fit_rows: int = MAX_FIT_ROWS,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """Fit on the trainable approaches, oversampled to balance the classes and capped at ``max_fit_rows``."""
        train_df = filter_trainable(approaches)
        scaler = StandardScaler.fit(train_df, FEATURES)
        balanced_df = balanced_sample(
            build_feature_rows(train_df, scaler), max_fit_rows, seed
        )
        return cls(
            scaler,
            params,
            fit_covering_forest(balanced_df, [params], seed, max_fit_rows),
            balanced_df.isEmpty(),
        )

    def scorer(self, spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
        """Return a function that adds ``label``, ``score`` and ``prediction`` to raw batch or streaming approaches.

        ``score`` and ``prediction`` are null if any feature is missing or non-finite.
        """
        forest_scorer = ForestScorer(spark, self.forest, [self.setting])
        features = when(has_finite_features(), self.scaler.features()).otherwise(
            lit([0.0] * len(FEATURES))
        )
        score = when(
            has_finite_features() & (not self.is_blank),
            least(col("scores")[0], lit(1.0)),
        )

        def with_predictions(approaches: DataFrame) -> DataFrame:
            features_df = approaches.withColumns(
                {"label": col("hazardous").cast("int"), "features": features}
            )
            return with_decision(forest_scorer.transform(features_df), score).drop(
                "features", "scores"
            )

        return with_predictions

    def score(self, approaches: DataFrame) -> DataFrame:
        """Score raw batch or streaming approaches.

        Each row includes the hyperparameters and a ``status`` of ``scored`` or ``incomplete``.
        """
        status = (
            when(has_finite_features(), "scored")
            .otherwise("incomplete")
            .alias("status")
        )
        param_cols = [
            lit(value).alias(name) for name, value in asdict(self.setting).items()
        ]
        scored_df = self.scorer(approaches.sparkSession)(approaches)
        return scored_df.select(
            "row_id", "label", status, *param_cols, "score", "prediction"
        )

    def save(self, store: Store) -> None:
        """Save all artifacts atomically, so a stream never pairs a new scaler or hyperparameters with stale trees."""
        schema = (
            "".join(f"{name} int, " for name in asdict(self.setting))
            + "is_blank boolean"
        )
        with store.write_bundle("tuned_forest") as bundle:
            bundle.write("scaling", self.scaler.to_table(store.spark))
            bundle.write(
                "setting",
                create_literal_df(
                    store.spark, [(*astuple(self.setting), self.is_blank)], schema
                ),
            )
            save_classifier(self.forest, bundle, "trees")

    @staticmethod
    def is_saved(store: Store) -> bool:
        return bool(store.versions("tuned_forest"))

    @classmethod
    def load(cls, store: Store) -> Self:
        bundle = store.read_bundle("tuned_forest")
        *param_values, is_blank = bundle.read("setting").first()
        scaler = StandardScaler.from_table(bundle.read("scaling"))
        return cls(
            scaler,
            ForestSetting(*param_values),
            load_classifier(bundle, "trees"),
            is_blank,
        )
