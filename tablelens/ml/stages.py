"""Spark ML ``Pipeline`` stages for lookup joins, encoders, scalers and boosted trees.

A fitted ``PipelineModel`` of these stages bundles a model with all its feature preprocessing. It supports
standard ML persistence and triggers no action on its input, so it can transform streaming DataFrames.
Each stage stores its fitted state as a DataFrame, which stays distributed if it can grow with the data.
"""

from abc import abstractmethod
from dataclasses import asdict

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasOutputCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReader,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit, transform

from tablelens.functions.randomness import DEFAULT_SEED
from tablelens.ml.encoding import OneHotEncoding, TargetEncoding
from tablelens.ml.regressors import (
    BoostedRegressor,
    BoostingSetting,
    fit_boosted_regressor,
)
from tablelens.ml.scaling import MinMaxScaler, StandardScaler
from tablelens.operators.joins import LookupTable

PREDICTION = "_prediction"


class Stage(HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Base pipeline stage that accepts its params as keyword arguments."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class TableBackedModel(Model, Stage):
    """A fitted stage that is persisted as its params and its ``table``."""

    def __init__(self, table: DataFrame | None = None, **params):
        super().__init__(**params)
        self.table, self._fitted = table, None

    @staticmethod
    @abstractmethod
    def decode(table: DataFrame):
        """Deserialise the table into the object that performs the transform."""

    def fitted(self):
        """Return the decoded table, cached so that it is decoded only once across batches."""
        self._fitted = self._fitted or self.decode(self.table)
        return self._fitted

    def write(self) -> MLWriter:
        return _TableModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableModelReader(cls)


class _TableModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/data")


class _TableModelReader(DefaultParamsReader):
    def load(self, path: str) -> TableBackedModel:
        model = super().load(path)
        model.table = self.sparkSession.read.parquet(f"{path}/data")
        return model


class LookupJoin(TableBackedModel):
    """Left-joins the lookup table on ``inputCols``. Unmatched rows get nulls in the added columns."""

    decode = LookupTable.of

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.fitted().join_to(df, self.getInputCols())


class TargetEncoder(Estimator, Stage, HasLabelCol):
    """Fits a `TargetEncoding` on a single input column."""

    def _fit(self, df: DataFrame) -> Model:
        (column,) = self.getInputCols()
        return self._copyValues(
            TargetEncoderModel(
                TargetEncoding.fit(df, column, self.getLabelCol()).to_table()
            )
        )


class TargetEncoderModel(TableBackedModel):
    decode = TargetEncoding.from_table

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.fitted().transform(df, self.getOutputCol())


class Standardiser(Estimator, Stage):
    """Fits a `StandardScaler`. The model adds the scaled input columns as a single array column."""

    def _fit(self, df: DataFrame) -> Model:
        scaler = StandardScaler.fit(df, self.getInputCols())
        return self._copyValues(StandardiserModel(scaler.to_table(df.sparkSession)))


class StandardiserModel(TableBackedModel):
    decode = StandardScaler.from_table

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), self.fitted().features())


class IndicatorEncoder(Estimator, Stage):
    """Fits a `OneHotEncoding`. The model adds the standardised indicators as a single array column."""

    def _fit(self, df: DataFrame) -> Model:
        encoding = OneHotEncoding.fit(df, self.getInputCols())
        return self._copyValues(
            IndicatorEncoderModel(encoding.to_table(df.sparkSession))
        )


class IndicatorEncoderModel(TableBackedModel):
    decode = OneHotEncoding.from_table

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), self.fitted().standardised())


class BoostedTrees(Estimator, Stage, HasLabelCol, HasSeed):
    """Fits boosted trees to the min-max scaled label using the arrays in ``inputCols``. Requires a ``row_id`` column.

    The model predicts on the label's original scale, or returns null if there was no training data.
    """

    setting = Param(Params._dummy(), "setting", "the fields of a BoostingSetting")

    def __init__(
        self,
        setting: BoostingSetting = BoostingSetting(),
        seed: int = DEFAULT_SEED,
        **params,
    ):
        super().__init__(setting=asdict(setting), seed=seed, **params)

    def _fit(self, df: DataFrame) -> PipelineModel:
        label_scaler = MinMaxScaler.fit(df, self.getLabelCol())
        setting = BoostingSetting(**self.getOrDefault("setting"))
        training_cols = {
            "features": concat(*self.getInputCols()),
            "label": label_scaler.scale(self.getLabelCol()),
        }
        regressor = fit_boosted_regressor(
            df.withColumns(training_cols), setting, self.getSeed()
        )
        return PipelineModel(
            [
                BoostedTreesModel(
                    regressor.to_table(df.sparkSession),
                    inputCols=self.getInputCols(),
                    outputCol=PREDICTION,
                ),
                InverseScaler(
                    label_scaler.to_table(df.sparkSession),
                    outputCol=self.getOutputCol(),
                ),
            ]
        )


class BoostedTreesModel(TableBackedModel):
    """Predicts from concatenated arrays of standardised features. Nulls are imputed with 0, the mean."""

    decode = BoostedRegressor.from_table

    def _transform(self, df: DataFrame) -> DataFrame:
        features = transform(
            concat(*self.getInputCols()), lambda value: coalesce(value, lit(0.0))
        )
        return df.withColumn(self.getOutputCol(), self.fitted().prediction(features))


class InverseScaler(TableBackedModel):
    decode = MinMaxScaler.from_table

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.getOutputCol(), self.fitted().unscale(PREDICTION)
        ).drop(PREDICTION)
