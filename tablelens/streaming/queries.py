"""Streaming queries over a data directory. Pass the ``output`` of a previous run to resume it."""

from pyspark.sql import DataFrame, SparkSession
from tablelens.sources.datasets import (
    COUNTRY_SHAPES,
    CROP_CLIMATE,
    CSV_LINES,
    EMOTION_MODEL,
    FACE_UPLOADS,
    NEO_APPROACHES,
    PLAYER_SEASONS,
)
from tablelens.sources.inputs import Input
from tablelens.sources.store import Store
