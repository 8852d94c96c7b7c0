import numpy as np
import pytest
from tablelens.plans.asteroids import jobs, queries
from tablelens.plans.asteroids.approaches import FEATURES
from tablelens.sources.datasets import NEO_APPROACHES
from tablelens.sources.inputs import Input
from tablelens.sources.store import Store
from tests.support import assert_rows_equal, to_sorted_pandas, table


def load_complete_rows(data_dir):
    """Return IDs, labels (NaN if unknown) and raw features of approaches whose features are all finite, sorted by ID."""
    rows = table(data_dir, "neo_approaches").to_pandas().sort_values("row_id")
    rows = rows[np.isfinite(rows[list(FEATURES)]).all(axis=1)]
    return (
        rows.row_id.to_numpy(),
        rows.hazardous.astype(float).to_numpy(),
        rows[list(FEATURES)].to_numpy(),
    )


def load_standardised_rows(data_dir):
    ids, labels, features = load_complete_rows(data_dir)
    has_label = ~np.isnan(labels)
    return (
        ids,
        labels,
        (features - features[has_label].mean(axis=0)) / features[has_label].std(axis=0),
        has_label,
    )


def compute_holdout_auc_and_f1(predictions):
    holdout = predictions[predictions.split == "test"]
    n_positives = holdout.label.sum()
    roc_auc = (
        holdout.score.rank()[holdout.label == 1].mean() - (n_positives + 1) / 2
    ) / (len(holdout) - n_positives)
    return roc_auc, 2 * (holdout.label * holdout.prediction).sum() / (
        n_positives + holdout.prediction.sum()
    )


def test_split_is_standardised_with_training_statistics(spark, data_dir):
    ids, labels, features = load_complete_rows(data_dir)
    has_label = ~np.isnan(labels)
    split = to_sorted_pandas(queries.neo_train_test_split(spark, data_dir), "row_id")
    assert (
        split.row_id.tolist() == ids[has_label].tolist()
        and split.label.tolist() == labels[has_label].tolist()
    )
    assert (split.split == "test").sum() == -(-has_label.sum() // 5)
    train_features = features[has_label][split.split == "train"]
    np.testing.assert_allclose(
        np.stack(split.features),
        (features[has_label] - train_features.mean(axis=0))
        / train_features.std(axis=0),
    )


def test_class_densities_cover_both_classes(spark, awkward_dir):
    curves = to_sorted_pandas(
        queries.neo_class_density(spark, awkward_dir), "grid_index"
    ).groupby(["feature", "hazardous"])
    assert [
        np.trapezoid(curve.density, curve.x) for _, curve in curves
    ] == pytest.approx([1] * 8, abs=0.01)


@pytest.mark.parametrize(
    ("method", "n_settings", "metric", "floor"),
    [("random", 30, "accuracy", 0.91), ("grid", 36, "f1", 0.55)],
)
def test_hyperparameter_search_finds_accurate_forest_that_scores_new_tables(
    spark, store, sample_dir, awkward_dir, method, n_settings, metric, floor
):
    approaches = Input(NEO_APPROACHES.path_in(sample_dir))
    scored_df = jobs.tune_and_score_hazards(approaches, store, Store(spark), method)
    predictions = to_sorted_pandas(scored_df, "row_id")
    ranking = to_sorted_pandas(store.read("ranking"), "rank")
    assert (
        len(ranking) == n_settings
        and min(ranking[f"mean_{metric}"].min(), ranking[f"test_{metric}"][0]) >= floor
    )

    roc_auc, f1 = compute_holdout_auc_and_f1(predictions)
    assert roc_auc >= 0.92 and 0.5 <= f1 == pytest.approx(
        store.read("class_report").where("label = '1'").first().f1
    )
    param_columns = ["n_trees", "max_depth", "min_split", "min_leaf"]
    assert (predictions[param_columns] == ranking[param_columns].iloc[0]).all(axis=None)
    assert predictions.split.notna().equals(
        (predictions.status == "scored") & predictions.label.notna()
    )
    assert_rows_equal(
        jobs.score_hazards(approaches, store, Store(spark)), scored_df.drop("split")
    )

    edge_case_predictions = to_sorted_pandas(
        jobs.score_hazards(
            Input(NEO_APPROACHES.path_in(awkward_dir)), store, Store(spark)
        ),
        "row_id",
    )
    assert len(edge_case_predictions) == table(awkward_dir, "neo_approaches").num_rows
    assert (
        edge_case_predictions.row_id[edge_case_predictions.score.notna()].tolist()
        == load_complete_rows(awkward_dir)[0].tolist()
    )
    assert edge_case_predictions.score.isna().equals(
        edge_case_predictions.status == "incomplete"
    )
