"""Hit song reports. Functions expect the cleaned hit rows unless they take `Cohorts` or song profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    try_divide,
    when,
)

from tablelens.functions.columns import all_not_null, null_safe_isin, alias_all, number
from tablelens.functions.dates import SEASONS
from tablelens.functions.numbers import EDGE_TOLERANCE, round_half_even
from tablelens.operators import aggregates
from tablelens.operators.distributions import with_bins
from tablelens.operators.joins import union_with_source
from tablelens.operators.ranking import top_n, top_n_per_group, with_global_row_number
from tablelens.plans.music.tracks import Cohorts
from tablelens.runtime import materialize
from tablelens.sources.datasets import AUDIO_FEATURES

NUM_TOP_GENRES = 5
ARTIST_SEPARATOR = " - "
SONG_KEY = ("title", "album_single", "album", "release_season", "genre")
SONG_MEASURES = ("popularity", "duration_min", *AUDIO_FEATURES)

# Markets classified as European.
EUROPEAN_COUNTRIES = (
    "Albania",
    "Andorra",
    "Austria",
    "Belarus",
    "Belgium",
    "Bosnia and Herzegovina",
    "Bulgaria",
    "Croatia",
    "Czech Republic",
    "Denmark",
    "Estonia",
    "Finland",
    "France",
    "Germany",
    "Greece",
    "Hungary",
    "Iceland",
    "Ireland",
    "Italy",
    "Kosovo",
    "Latvia",
    "Liechtenstein",
    "Lithuania",
    "Luxembourg",
    "Malta",
    "Moldova",
    "Monaco",
    "Montenegro",
    "Netherlands",
    "North Macedonia",
    "Norway",
    "Poland",
    "Portugal",
    "Romania",
    "Russia",
    "San Marino",
    "Serbia",
    "Slovakia",
    "Slovenia",
    "Spain",
    "Sweden",
    "Switzerland",
    "Ukraine",
    "United Kingdom",
    "Vatican City",
)

# Maps each ranking name to its row limit and sort columns (all descending).
ARTIST_RANKINGS = {
    "appearances": (20, ("appearances",)),
    "unique_hits": (20, ("unique_hits",)),
    "hits_first": (10, ("unique_hits", "appearances", "followers")),
    "followers_first": (10, ("followers", "appearances", "unique_hits")),
}


def _count_hits_by(hits: DataFrame, *keys: str) -> DataFrame:
    return (
        hits.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(count("*").alias("hit_rows"))
    )


def count_hits_by_release_date(hits: DataFrame) -> DataFrame:
    """Count hits per release date, with row numbers in ascending date order."""
    date_counts = with_global_row_number(
        _count_hits_by(hits, "release_date"), ["release_date"]
    )
    return date_counts.select("release_date", col("position").cast("int"), "hit_rows")


def release_seasons(hits: DataFrame) -> DataFrame:
    """Count hits per release season in calendar order. The count is null for seasons with no hits."""
    counts = aggregates.count_by_listed_values(hits, "release_season", SEASONS)
    return counts.selectExpr("position", "release_season", "n_rows AS hit_rows")


def genre_ranking(hits: DataFrame) -> DataFrame:
    """Rank all genres by hit count. Top genres also get their mean popularity and its share of the top-genre total."""
    agg_exprs = {"hit_rows": count("*"), "mean_popularity": avg("popularity")}
    genre_stats = (
        hits.filter(isnotnull("genre")).groupBy("genre").agg(*alias_all(agg_exprs))
    )
    ranked = with_global_row_number(genre_stats, [desc("hit_rows"), "genre"], "rank")
    popularity = when(col("rank") <= NUM_TOP_GENRES, col("mean_popularity"))
    total = number(ranked.agg(F.sum(popularity)).first()[0])
    popularity_columns = {
        "mean_popularity": popularity,
        "popularity_pct": try_divide(100 * popularity, total),
    }
    return ranked.select(
        "genre", col("rank").cast("int"), "hit_rows", *alias_all(popularity_columns)
    )


def genres_by_country(hits: DataFrame) -> DataFrame:
    """Count hits per market for each of the top genres."""
    return _count_hits_by(
        aggregates.filter_top_categories(hits, "genre", NUM_TOP_GENRES),
        "country",
        "genre",
    )


def genre_shares_by_season(hits: DataFrame) -> DataFrame:
    """Compute the share of hits per release season for each of the top genres."""
    top_genre_hits = aggregates.filter_top_categories(hits, "genre", NUM_TOP_GENRES)
    return aggregates.crosstab(
        top_genre_hits, "genre", "release_season"
    ).withColumnRenamed("n_rows", "hit_rows")


def market_cohorts(hits: DataFrame) -> DataFrame:
    """Compute mean audio features by market. ``hits_other`` covers all non-European rows, including USA and Global."""
    country = col("country")
    in_europe = null_safe_isin("country", EUROPEAN_COUNTRIES)
    market_filters = {
        "hits_usa": country == "USA",
        "hits_europe": in_europe,
        "hits_other": ~in_europe,
        "hits_global": country == "Global",
    }
    return aggregates.cohort_means(hits, AUDIO_FEATURES, market_filters)


def format_shares(cohorts: Cohorts) -> DataFrame:
    """Compute the percentage of hits that are singles, album tracks and collaborations, and of collaborations overall."""
    release_format = col("album_single")
    is_collaboration = col("artist").contains(ARTIST_SEPARATOR)
    return cohorts.raw.agg(
        aggregates.percent_where(
            release_format.contains("single"), among=cohorts.is_hit
        ).alias("single_pct"),
        aggregates.percent_where(
            release_format.contains("album"), among=cohorts.is_hit
        ).alias("album_pct"),
        aggregates.percent_where(is_collaboration, among=cohorts.is_hit).alias(
            "hit_collab_pct"
        ),
        aggregates.percent_where(is_collaboration).alias("all_collab_pct"),
    )


def compare_with_control_group(cohorts: Cohorts) -> DataFrame:
    """Compare mean audio features between hits and an equal-sized random sample of non-hits."""
    combined_df = union_with_source(
        {"hit": cohorts.hits, "control": cohorts.control_group().drop("draw_no")},
        "group",
    )
    is_hit = col("group") == "hit"

    def build_agg_exprs(feature: str) -> dict[str, Column]:
        return {
            "sample_rows": count_if(~is_hit),
            "hits_mean": avg(when(is_hit, col(feature))),
            "other_mean": avg(when(~is_hit, col(feature))),
        }

    return aggregates.summarize_columns(
        combined_df, AUDIO_FEATURES, build_agg_exprs, "feature"
    )


def bin_duration_by_popularity(cohorts: Cohorts, bins: int = 30) -> DataFrame:
    """Compute a 2D histogram of song duration against popularity, with separate bin edges for each cohort."""
    bin_columns = ["popularity", "duration_min"]
    filtered_df = cohorts.labelled.filter(col("cohort") != "hit_title").filter(
        all_not_null(*bin_columns)
    )
    binned = with_bins(filtered_df, bin_columns, bins, ["cohort"]).withColumnRenamed(
        "duration_min_bin", "duration_bin"
    )
    by_bin = binned.groupBy("cohort", "popularity_bin", "duration_bin")
    return by_bin.agg(
        count("*").alias("n_rows"), avg("duration_min").alias("mean_duration_min")
    )


def _aggregate_by_artist(hits: DataFrame) -> DataFrame:
    agg_exprs = {
        "appearances": count("*"),
        "unique_hits": count_distinct("title"),
        "followers": aggregates.first_non_null("artist_followers", "row_id"),
    }
    return hits.filter(isnotnull("artist")).groupBy("artist").agg(*alias_all(agg_exprs))


def artist_rankings(hits: DataFrame) -> DataFrame:
    """Build all rankings in `ARTIST_RANKINGS` from a single aggregation. A collaboration counts as one artist."""
    artist_stats = materialize(_aggregate_by_artist(hits))
    rankings = {
        name: top_n(
            artist_stats,
            [*map(desc_nulls_last, sort_columns), "artist"],
            limit,
            "position",
        )
        for name, (limit, sort_columns) in ARTIST_RANKINGS.items()
    }
    return union_with_source(rankings, "ranking").select(
        "ranking", "position", *artist_stats.columns
    )


def get_top_titles(hits: DataFrame, n: int = 10) -> DataFrame:
    """Return each artist's top ``n`` titles by hit count."""
    title_counts = _count_hits_by(hits, "artist", "title")
    top_titles = top_n_per_group(
        title_counts, ["artist"], [desc("hit_rows"), "title"], n, "position"
    )
    return top_titles.select("artist", "position", "title", "hit_rows")


def get_top_two_artists(hits: DataFrame) -> list[str]:
    """Return the two artists with the most distinct hits, in descending order."""
    sort_order = [desc("unique_hits"), desc("appearances"), "artist"]
    return [
        row.artist
        for row in _aggregate_by_artist(hits)
        .orderBy(*sort_order)
        .select("artist")
        .take(2)
    ]


def build_song_profiles(hits: DataFrame, artists: Sequence[str]) -> DataFrame:
    """Return one row per song for the given artists, with each measure averaged across markets."""
    by_song = (
        hits.filter(col("artist").isin(list(artists)))
        .filter(all_not_null(*SONG_KEY))
        .groupBy("artist", *SONG_KEY)
    )
    return by_song.agg(*(avg(measure).alias(measure) for measure in SONG_MEASURES))


def bin_songs_by_duration_and_popularity(songs: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a 2D histogram per artist from the output of `build_song_profiles`, with shared bin edges."""
    bin_columns = ["popularity", "duration_min"]
    # Means of equal values can differ by floating-point error, so require a minimum range to avoid binning that noise.
    binned = with_bins(
        materialize(songs.filter(all_not_null(*bin_columns))),
        bin_columns,
        bins,
        least_range=EDGE_TOLERANCE,
    )
    by_bin = binned.groupBy(
        "artist", "popularity_bin", col("duration_min_bin").alias("duration_bin")
    )
    return by_bin.agg(
        count("*").alias("n_songs"),
        *(avg(column).alias(f"mean_{column}") for column in bin_columns),
    )


def compare_top_songs(hits: DataFrame, artists: Sequence[str], n: int = 3) -> DataFrame:
    """Compare two artists' ``n`` most popular songs rank by rank, keeping only ranks where both have a song."""
    artist_a, artist_b = (
        lit(name).cast("string") for name in (*artists, None, None)[:2]
    )
    popularity_a, popularity_b = (
        F.max(when(col("artist") == artist, col("popularity")))
        for artist in (artist_a, artist_b)
    )

    def round_to_integer(value: Column) -> Column:
        return round_half_even(value, 0, exact_places=6).try_cast("bigint")

    agg_exprs = {
        "artist_a": artist_a,
        "artist_b": artist_b,
        "popularity_a": round_to_integer(popularity_a),
        "popularity_b": round_to_integer(popularity_b),
        "difference": round_to_integer(popularity_a - popularity_b),
        "songs": count("*"),
    }
    top_songs = top_n_per_group(
        build_song_profiles(hits, artists),
        ["artist"],
        [desc("popularity")],
        n,
        "position",
    )
    return (
        top_songs.groupBy("position")
        .agg(*alias_all(agg_exprs))
        .filter(col("songs") == 2)
        .drop("songs")
    )
