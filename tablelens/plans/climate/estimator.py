"""Spark ML pipeline that predicts economic impact from raw observations."""

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tablelens.functions.columns import all_not_null
from tablelens.functions.randomness import DEFAULT_SEED
from tablelens.ml.regressors import BoostingSetting
from tablelens.ml.stages import (
    BoostedTrees,
    IndicatorEncoder,
    LookupJoin,
    Stage,
    Standardiser,
    TargetEncoder,
)
from tablelens.operators.geometry import with_centroid
from tablelens.plans.climate.features import CATEGORIES, NUMBERS, REGION_FEATURE
from tablelens.plans.climate.observations import IMPACT, clean_observations
from tablelens.runtime import materialize
from tablelens.sources.store import Store

PIPELINE_TABLE = "impact_pipeline"
FEATURE_ARRAY_COLUMNS = ("_numbers", "_indicators", "_region")


class ObservationCleaner(Transformer, Stage):
    """Normalises country names to match the country shapes and replaces non-finite values with null."""

    def _transform(self, observations: DataFrame) -> DataFrame:
        return clean_observations(observations)


class PredictionPostprocessor(Transformer, Stage):
    """Adds ``status`` and ``impact``, and sets ``estimate`` to null where any of ``inputCols`` is null."""

    def _transform(self, df: DataFrame) -> DataFrame:
        is_complete = all_not_null(*self.getInputCols())
        output_cols = {
            "status": when(is_complete, "complete").otherwise("incomplete"),
            "impact": col(IMPACT),
            "estimate": when(is_complete, col("estimate")),
        }
        return df.withColumns(output_cols).drop(REGION_FEATURE, *FEATURE_ARRAY_COLUMNS)


def fit(
    observations: DataFrame,
    shapes: DataFrame,
    params: BoostingSetting = BoostingSetting(),
    seed: int = DEFAULT_SEED,
) -> PipelineModel:
    """Fit the encoders, scalers and boosted trees on complete observations, and bundle them with the country lookup.

    The model's ``transform`` cleans raw batch or streaming observations and joins their country's location.
    It adds ``status``, ``impact`` and, for ``complete`` rows, an ``estimate`` in millions of USD.
    """
    countries = with_centroid(shapes).withColumnRenamed("admin_name", "country")
    enrichment = PipelineModel(
        [ObservationCleaner(), LookupJoin(countries, inputCols=["country"])]
    )
    numeric_col, indicator_col, region_col = FEATURE_ARRAY_COLUMNS
    estimators = [
        TargetEncoder(inputCols=["region"], labelCol=IMPACT, outputCol=REGION_FEATURE),
        Standardiser(inputCols=NUMBERS, outputCol=numeric_col),
        IndicatorEncoder(inputCols=CATEGORIES, outputCol=indicator_col),
        Standardiser(inputCols=[REGION_FEATURE], outputCol=region_col),
        BoostedTrees(
            params,
            seed,
            inputCols=FEATURE_ARRAY_COLUMNS,
            labelCol=IMPACT,
            outputCol="estimate",
        ),
    ]
    model = Pipeline(stages=estimators).fit(
        materialize(enrichment.transform(observations).dropna())
    )
    return PipelineModel(
        [
            *enrichment.stages,
            *model.stages,
            PredictionPostprocessor(inputCols=[*NUMBERS, *CATEGORIES, "region"]),
        ]
    )


def save(pipeline: PipelineModel, store: Store) -> None:
    store.write_model(PIPELINE_TABLE, pipeline)


def has_saved_pipeline(store: Store) -> bool:
    return bool(store.versions(PIPELINE_TABLE))


def load(store: Store) -> PipelineModel:
    return store.read_model(PIPELINE_TABLE, PipelineModel)
