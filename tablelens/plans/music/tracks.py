"""Clean chart rows and split them into hit and non-hit cohorts."""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tablelens.functions.columns import number
from tablelens.functions.dates import season_of
from tablelens.functions.numbers import finite_or_null, is_finite
from tablelens.functions.parsing import parse_date, parse_double
from tablelens.functions.randomness import DEFAULT_SEED
from tablelens.operators.joins import LookupTable, join_lookup
from tablelens.operators.quantiles import column_quantiles
from tablelens.operators.sampling import sample_with_replacement
from tablelens.sources.datasets import AUDIO_FEATURES, LYRIC_THEMES

HIT_QUANTILE = 0.75
MILLISECONDS_PER_MINUTE = 60_000


def clean_tracks(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse date and numeric columns, derive the release season and use the broad genre as ``genre``."""
    passthrough_columns = [
        "row_id",
        "country",
        "title",
        "artist",
        "album_single",
        "album",
    ]
    release_date = parse_date("release_date")
    return raw_df.select(
        *extra_columns,
        *passthrough_columns,
        col("genre_new").alias("genre"),
        release_date.alias("release_date"),
        season_of(release_date).alias("release_season"),
        finite_or_null("popularity").alias("popularity"),
        "top10_dummy",
        parse_double("artist_followers").alias("artist_followers"),
        (parse_double("duration_ms") / MILLISECONDS_PER_MINUTE).alias("duration_min"),
        *(parse_double(feature).alias(feature) for feature in AUDIO_FEATURES),
        *(finite_or_null(theme).alias(theme) for theme in LYRIC_THEMES),
    )


@dataclass(frozen=True)
class Cohorts:
    """Split raw chart rows into cleaned cohorts. Hits are top-ten rows with popularity of at least ``threshold``."""

    raw: DataFrame
    threshold: float | None

    @classmethod
    def fit(cls, raw_df: DataFrame, quantile: float = HIT_QUANTILE) -> Self:
        """Fit the hit threshold to a popularity quantile of the top-ten rows (the upper quartile by default)."""
        top_ten_df = raw_df.filter((col("top10_dummy") == 1) & is_finite("popularity"))
        return cls(
            raw_df,
            column_quantiles(top_ten_df, ["popularity"], [quantile])["popularity"][0],
        )

    @property
    def is_hit(self) -> Column:
        """The hit predicate. It only compares columns with literals, which allows predicate pushdown."""
        popularity = col("popularity")
        return (
            (col("top10_dummy") == 1)
            & (popularity >= number(self.threshold))
            & (popularity < math.inf)
        )

    @cached_property
    def hits(self) -> DataFrame:
        return clean_tracks(self.raw.filter(self.is_hit))

    @cached_property
    def _hit_titles(self) -> LookupTable:
        return LookupTable.of(
            self.raw.filter(self.is_hit)
            .select("title", lit(True).alias("_hit_title"))
            .distinct()
        )

    @property
    def labelled(self) -> DataFrame:
        """All rows labelled with their ``cohort``: ``hit``, ``hit_title`` or ``non_hit``.

        A row that only shares its title with a hit is usually the same song in another
        market. It gets a separate cohort to avoid biasing the hit/non-hit comparison.
        """
        cohort = (
            when(self.is_hit, "hit")
            .when(col("_hit_title"), "hit_title")
            .otherwise("non_hit")
        )
        return clean_tracks(
            self._hit_titles.join_to(self.raw, ["title"]).withColumn("cohort", cohort),
            "cohort",
        )

    @property
    def non_hits(self) -> DataFrame:
        return clean_tracks(self._hit_titles.join_to(self.raw, ["title"], "left_anti"))

    def control_group(self, seed: int = DEFAULT_SEED) -> DataFrame:
        """Sample non-hits with replacement to match the hit count, numbering the rows by ``draw_no``."""
        sample_df = sample_with_replacement(
            self.non_hits, "row_id", self.hits.count(), seed
        )
        return clean_tracks(
            join_lookup(self.raw, sample_df, ["row_id"], "inner"), "draw_no"
        )
