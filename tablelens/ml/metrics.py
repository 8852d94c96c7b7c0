"""Model evaluation metrics, each computed in a single pass over the scored rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tablelens.functions.arrays import index_of
from tablelens.functions.columns import array_literal, alias_all
from tablelens.functions.numbers import ratio_or_zero
from tablelens.operators.aggregates import summarize_columns
from tablelens.operators.profiling import is_non_constant

MIN_PROBABILITY = 1e-7


def binary_metrics(
    scored: DataFrame, by: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Compute the confusion counts of ``label`` against ``prediction``, and the metrics for class 1. 0/0 gives 0.

    Rows are weighted by ``weight_col`` if given; otherwise each row counts once.
    """
    row_weight = col(weight_col) if weight_col else lit(1)
    outcomes = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    counts = {
        name: zeroifnull(
            F.sum(
                when(
                    (col("label") == label) & (col("prediction") == prediction),
                    row_weight,
                )
            )
        )
        for name, (label, prediction) in outcomes.items()
    }
    tn, fp, fn, tp = map(col, outcomes)
    scores = _class_scores(tp, tp + fp, tp + fn) | {
        "accuracy": ratio_or_zero(tp + tn, tn + fp + fn + tp)
    }
    return scored.groupBy(*by).agg(*alias_all(counts)).withColumns(scores)


def _class_scores(
    true_positives: Column, n_predicted: Column, n_actual: Column
) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(true_positives, n_predicted),
        "recall": ratio_or_zero(true_positives, n_actual),
        "f1": ratio_or_zero(2 * true_positives, n_predicted + n_actual),
    }


def confusion_matrix(
    scored: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` for every pair of ``actual`` and ``predicted`` labels (as strings), including zero counts."""
    label_cols = {
        "actual": col("label").cast("string"),
        "predicted": col("prediction").cast("string"),
    }
    observed = scored.select(*by, *alias_all(label_cols), lit(1).alias("n"))
    groups = (
        scored.select(*by).distinct()
        if by
        else scored.sparkSession.range(0, 1, 1, 1).drop("id")
    )
    all_classes = explode(array_literal(classes, "string"))
    zero_counts = (
        groups.withColumn("actual", all_classes)
        .withColumn("predicted", all_classes)
        .withColumn("n", lit(0))
    )
    return (
        observed.unionByName(zero_counts)
        .groupBy(*by, *label_cols)
        .agg(F.sum("n").alias("n_rows"))
    )


def class_report(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus ``macro avg`` and ``weighted avg`` rows."""
    label = col("label")
    is_actual = col("actual") == label
    is_predicted = col("predicted") == label

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_rows")).otherwise(0))

    scores = _class_scores(
        count_where(is_actual & is_predicted),
        count_where(is_predicted),
        count_where(is_actual),
    )
    cells = matrix.withColumn(
        "label", explode(array_distinct(array("actual", "predicted")))
    )
    per_class = cells.groupBy(*by, "label").agg(
        *alias_all(scores), count_where(is_actual).alias("support")
    )

    # Each class contributes to three report rows: its own and the two averages.
    entries = [
        (label, lit(1)),
        (lit("macro avg"), lit(1)),
        (lit("weighted avg"), col("support")),
    ]
    entries = array(
        *(
            struct(name.alias("label"), weight.cast("double").alias("weight"))
            for name, weight in entries
        )
    )
    means = {
        name: ratio_or_zero(F.sum(col(name) * col("weight")), F.sum("weight"))
        for name in scores
    }
    contributions = per_class.select(*by, inline(entries), *scores, "support")
    return contributions.groupBy(*by, "label").agg(
        *alias_all(means), F.sum("support").alias("support")
    )


def classification_tables(
    scored: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Return the confusion matrix and the classification report, keyed by the output table names that jobs use."""
    matrix = confusion_matrix(scored, classes, by)
    return {"confusion_matrix": matrix, "class_report": class_report(matrix, by)}


def accuracy_and_loss(
    scored: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``accuracy`` and mean cross-entropy from ``label``, ``prediction`` and ``probabilities``."""
    true_class_probability = greatest(
        get("probabilities", index_of("label", classes)), lit(MIN_PROBABILITY)
    )
    return scored.groupBy(*by).agg(
        count("*").alias("n_rows"),
        avg((col("label") == col("prediction")).cast("double")).alias("accuracy"),
        avg(-log(true_class_probability)).alias("log_loss"),
    )


def regression_metrics(
    scored: DataFrame, target: str, prediction_cols: Mapping[str, str]
) -> DataFrame:
    """Compute MSE, RMSE, MAE and R-squared per ``model``. ``prediction_cols`` maps each model to its column."""

    def build_metrics(model: str) -> dict[str, Column]:
        error = col(prediction_cols[model]) - col(target)
        mse = avg(error * error)
        r2 = when(is_non_constant(target), 1 - try_divide(mse, var_pop(target)))
        return {
            "n": count(error),
            "mse": mse,
            "rmse": sqrt(mse),
            "mae": avg(F.abs(error)),
            "r2": r2,
        }

    return summarize_columns(scored, list(prediction_cols), build_metrics, "model")
