"""End-to-end jobs for training, tuning and applying asteroid hazard models."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import product
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from tablelens.functions.randomness import DEFAULT_SEED
from tablelens.ml import classifiers, search
from tablelens.ml.forests import ForestSetting, fit_covering_forest, with_forest_scores
from tablelens.ml.metrics import binary_metrics, classification_tables
from tablelens.ml.oversampling import balanced, balanced_sample
from tablelens.ml.saving import load_classifier, save_classifier
from tablelens.ml.trials import Trials
from tablelens.operators.sampling import exact_split_column, with_folds
from tablelens.plans.asteroids.approaches import (
    CLASSES,
    HoldoutSplit,
    TunedForest,
    class_shares,
    filter_trainable,
)
from tablelens.runtime import map_concurrently, materialize
from tablelens.sources.datasets import NEO_APPROACHES
from tablelens.sources.inputs import Input
from tablelens.sources.store import Store
from tablelens.sources.tables import create_literal_df

MODELS = {
    "logistic": classifiers.fit_logistic,
    "rbf_svm": classifiers.fit_rbf_svm,
    "boosted_trees": classifiers.fit_boosted_trees,
    "random_forest": classifiers.fit_random_forest,
    "knn": classifiers.fit_knn,
}

# Random forest hyperparameter grid. A depth of 30, the MLlib maximum, stands in for unlimited depth.
FOREST_GRID = search.grid(
    ForestSetting,
    n_trees=(100, 200),
    max_depth=(10, 20, 30),
    min_split=(2, 5),
    min_leaf=(1, 2, 4),
)
SEARCH_CONFIGS = {
    "grid": {"folds": 5, "metric": "f1"},
    "random": {"draws": 30, "folds": 3, "metric": "accuracy"},
}


def compare_hazard_models(
    approaches: Input,
    output: Store,
    models: Mapping[str, Callable[[DataFrame], classifiers.Classifier]] = MODELS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit each classifier with and without oversampling, and evaluate all on the same 20% holdout set.

    Writes the class distribution, the test predictions, and each fitted model with its confusion
    matrix and classification report. Returns the saved comparison table, with one row per run.
    """
    spark = output.spark
    raw_df = approaches.read(NEO_APPROACHES, output)
    holdout = HoldoutSplit.of(raw_df, seed)
    train_df = materialize(holdout.training)
    test_df = materialize(holdout.test)
    train_sets = {False: train_df, True: balanced(train_df, seed=seed)}
    run_cols = ["model", "oversampled"]
    runs = list(product(models, train_sets))

    def fit_and_predict(run: tuple[str, bool]) -> DataFrame:
        name, oversampled = run
        classifier = models[name](train_sets[oversampled])
        save_classifier(
            classifier, output, f"models/{name}{'_oversampled' * oversampled}"
        )
        scored_df = classifier.transform(test_df).withColumns(
            dict(zip(run_cols, map(lit, run)))
        )
        return materialize(
            scored_df.select(*run_cols, "row_id", "label", "score", "prediction")
        )

    scored_dfs = map_concurrently(spark, fit_and_predict, runs, at_once=len(runs))
    predictions = output.write(
        "test_predictions", reduce(DataFrame.unionByName, scored_dfs)
    )

    train_counts = {oversampled: df.count() for oversampled, df in train_sets.items()}
    test_count = test_df.count()
    sizes = [
        (name, oversampled, train_counts[oversampled], test_count)
        for name, oversampled in runs
    ]
    sizes = create_literal_df(
        spark,
        sizes,
        "model string, oversampled boolean, train_rows bigint, test_rows bigint",
    )
    tables = {
        "comparison": sizes.join(
            binary_metrics(predictions, run_cols), run_cols, "left"
        ).fillna(0),
        "class_shares": class_shares(raw_df),
        "scaling": holdout.scaler.to_table(spark),
    }
    return output.write_all(
        tables | classification_tables(predictions, CLASSES, run_cols)
    )["comparison"]


def search_forests(
    approaches: Input,
    output: Store,
    grid: Sequence[ForestSetting] = FOREST_GRID,
    draws: int | None = None,
    folds: int = 5,
    metric: Literal["f1", "accuracy", "precision", "recall"] = "f1",
    max_fit_rows: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune a random forest by stratified cross-validation, then refit the best and evaluate it on a 20% holdout set.

    Searches the full grid, or ``draws`` random candidates from it. Each fold oversamples only its own
    training rows, so validation data cannot leak into the synthetic samples. Forests train on all
    of those rows unless ``max_fit_rows`` caps the sample size, with real rows filling at most half.
    Writes the best model with its confusion matrix and classification report, and returns the ranking.
    Rerunning with the same output location skips completed fits.
    """
    candidates = search.draw_settings(grid, draws or len(grid), seed)
    holdout = HoldoutSplit.of(approaches.read(NEO_APPROACHES, output), seed)
    train_df = materialize(
        with_folds(holdout.training, "row_id", folds, ["label"], seed)
    )
    balance_classes = partial(balanced_sample, max_rows=max_fit_rows, seed=seed)

    def evaluate(
        fold_train_df: DataFrame,
        val_df: DataFrame,
        pending: list,
        recorder: search.Recorder,
    ) -> search.Scores:
        return search.score_forests(
            fold_train_df, val_df, pending, metric, seed, max_fit_rows, recorder
        )

    def refit() -> classifiers.Classifier:
        return fit_covering_forest(
            balance_classes(train_df), ranked_params[:1], seed, max_fit_rows
        )

    trials = Trials(
        output,
        train_df,
        model="forest of cells",
        metric=metric,
        max_fit_rows=max_fit_rows,
        seed=seed,
    )
    cv_scores = search.cross_validate(
        train_df, folds, candidates, evaluate, trials, prepare=balance_classes
    )
    ranked_params = search.best_first(cv_scores)
    forest = trials.refit(ranked_params[0], refit, save_classifier, load_classifier)
    TunedForest(holdout.scaler, ranked_params[0], forest).save(output)
    predictions = materialize(
        with_forest_scores(forest, holdout.test, ranked_params[:1])
    )
    predictions = classifiers.with_decision(predictions, col("scores")[0])
    test_metrics = {f"test_{metric}": binary_metrics(predictions).first()[metric]}
    ranking = search.ranking_table(
        output.spark, ranked_params, cv_scores, f"mean_{metric}", test_metrics
    )
    tables = {"ranking": ranking, "fold_scores": trials.table()}
    return output.write_all(tables | classification_tables(predictions, CLASSES))[
        "ranking"
    ]


def score_hazards(approaches: Input, model: Store, output: Store) -> DataFrame:
    """Score labelled or unlabelled approaches with the tuned forest saved in the ``model`` store."""
    return output.write(
        "scored_records",
        TunedForest.load(model).score(approaches.read(NEO_APPROACHES, output)),
    )


def tune_and_score_hazards(
    approaches: Input,
    model: Store,
    output: Store,
    method: Literal["grid", "random"] = "random",
    grid: Sequence[ForestSetting] = FOREST_GRID,
    max_fit_rows: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune and save a random forest, then score every record with the saved model.

    The ranking and holdout reports are written to the ``model`` store. For scored records with a
    label, the ``split`` column shows whether they were in the training or test set.
    """
    search_forests(
        approaches,
        model,
        grid,
        **SEARCH_CONFIGS[method],
        max_fit_rows=max_fit_rows,
        seed=seed,
    )
    raw_df = approaches.read(NEO_APPROACHES, output)
    scored_df = TunedForest.load(model).score(raw_df)
    is_trainable = (col("status") == "scored") & isnotnull("label")
    split = when(
        is_trainable, exact_split_column(filter_trainable(raw_df), "row_id", seed=seed)
    ).alias("split")
    return output.write(
        "scored_records",
        scored_df.select(*scored_df.columns[:3], split, *scored_df.columns[3:]),
    )
