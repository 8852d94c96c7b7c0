"""Hit song analysis queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, log1p, percentile_approx

from tablelens.ml.scaling import StandardScaler
from tablelens.operators import aggregates, distributions, outliers, profiling
from tablelens.operators.correlation import correlations
from tablelens.operators.quantiles import QUARTILES
from tablelens.plans.music import jobs, reports
from tablelens.plans.music.tracks import Cohorts, clean_tracks
from tablelens.runtime import materialize
from tablelens.sources.datasets import CHART_TRACKS, CSV_LINES, LYRIC_THEMES
from tablelens.sources.inputs import Input
from tablelens.sources.store import Store
from tablelens.sources.tables import load


def _load_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, CHART_TRACKS)


def _fit_cohorts(spark: SparkSession, data_dir: str) -> Cohorts:
    return Cohorts.fit(_load_tracks(spark, data_dir))


def _load_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_cohorts(spark, data_dir).hits


def tracks_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned chart rows, with parsed dates and numbers and derived release seasons."""
    return clean_tracks(_load_tracks(spark, data_dir))


def tracks_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw chart table to show which columns have the most missing values."""
    return profiling.column_profile(_load_tracks(spark, data_dir))


def genre_domain_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct fine-grained and broad genres. The analysis uses the broad ones for their lower cardinality."""
    return aggregates.count_distinct_values(
        _load_tracks(spark, data_dir), ["genre", "genre_new"]
    )


def tracks_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate popularity quartiles per market and overall, with a relative rank error of 1/10,000."""
    quartiles = percentile_approx("popularity", list(QUARTILES), accuracy=10_000)
    agg_exprs = {
        "n": count("*"),
        "min": F.min("popularity"),
        "q1": quartiles[0],
        "median": quartiles[1],
        "q3": quartiles[2],
        "max": F.max("popularity"),
    }
    return aggregates.aggregate_with_total(
        tracks_clean(spark, data_dir).filter(isnotnull("popularity")),
        "country",
        agg_exprs,
    )


def tracks_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct title, artist and album counts per market and overall, to within about 1-2%."""
    agg_exprs = {
        f"n_{column}s": aggregates.approx_distinct_count(column)
        for column in ("title", "artist", "album")
    }
    return aggregates.aggregate_with_total(
        _load_tracks(spark, data_dir), "country", {"n_rows": count("*")} | agg_exprs
    )


def followers_popularity_scaled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardize followers and popularity, and save the fitted scaler for reuse."""
    tracks = tracks_clean(spark, data_dir).withColumnRenamed(
        "artist_followers", "followers"
    )
    scaler = StandardScaler.fit(tracks, ["followers", "popularity"])
    Store(spark, output).write("scaling", scaler.to_table(spark))
    scaled_columns = [
        scaler.scale(name).alias(f"{name}_scaled") for name in scaler.names
    ]
    return tracks.select(
        "row_id",
        "followers",
        log1p("followers").alias("log_followers"),
        *scaled_columns,
    )


def followers_popularity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of log-scaled artist followers against song popularity."""
    points = tracks_clean(spark, data_dir).select(
        log1p("artist_followers").alias("log_followers"), "popularity"
    )
    return distributions.pair_density(points, points.columns)


def artist_popularity_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of popularity for each artist."""
    tracks_with_artist = tracks_clean(spark, data_dir).filter(isnotnull("artist"))
    return outliers.grouped_box_stats(tracks_with_artist, ["artist"], "popularity")


def top_ten_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of popularity for top-ten rows. The third quartile is the hit threshold."""
    return profiling.describe(
        tracks_clean(spark, data_dir).filter(col("top10_dummy") == 1), ["popularity"]
    )


def hit_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per release date to show whether recent releases are more likely to be hits."""
    return reports.count_hits_by_release_date(_load_hits(spark, data_dir))


def hit_release_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per release season."""
    return reports.release_seasons(_load_hits(spark, data_dir))


def non_hit_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a random control group of non-hits, equal in size to the hit cohort."""
    return (
        _fit_cohorts(spark, data_dir)
        .control_group()
        .select("draw_no", "row_id", "title", "artist")
    )


def hits_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean audio features between hits and a control group of non-hits."""
    return reports.compare_with_control_group(_fit_cohorts(spark, data_dir))


def hit_genre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by hit count, with mean popularity for the top five."""
    return reports.genre_ranking(_load_hits(spark, data_dir))


def hit_genres_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per market for each of the top five genres."""
    return reports.genres_by_country(_load_hits(spark, data_dir))


def genre_season_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of hits per release season for each of the top five genres."""
    return reports.genre_shares_by_season(_load_hits(spark, data_dir))


def hit_market_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean audio features of hits across the US, European, non-European and global charts."""
    return reports.market_cohorts(_load_hits(spark, data_dir))


def hit_format_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the single, album track and collaboration shares of hits, and the overall collaboration share."""
    return reports.format_shares(_fit_cohorts(spark, data_dir))


def theme_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between lyric themes and popularity, separately for hits and non-hits."""
    labelled = _fit_cohorts(spark, data_dir).labelled
    return correlations(
        labelled, ["popularity", *LYRIC_THEMES], "cohort", ["hit", "non_hit"]
    )


def duration_popularity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of song duration against popularity, separately for hits and non-hits."""
    return reports.bin_duration_by_popularity(_fit_cohorts(spark, data_dir))


def top_hit_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top artists by hit appearances, distinct hits and followers."""
    return reports.artist_rankings(_load_hits(spark, data_dir))


def artist_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top ten titles by hit count."""
    return reports.get_top_titles(_load_hits(spark, data_dir))


def star_song_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the top two artists' hits to one row per song."""
    hits = _load_hits(spark, data_dir)
    return reports.build_song_profiles(hits, reports.get_top_two_artists(hits))


def star_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top two artists' three most popular songs, rank by rank."""
    hits = _load_hits(spark, data_dir)
    return reports.compare_top_songs(hits, reports.get_top_two_artists(hits))


def star_song_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of popularity, duration and audio features for the top two artists' songs."""
    return profiling.describe(
        materialize(star_song_profiles(spark, data_dir)), reports.SONG_MEASURES
    )


def star_song_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between popularity, duration and audio features for the top two artists' songs."""
    return correlations(star_song_profiles(spark, data_dir), reports.SONG_MEASURES)


def star_popularity_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of song popularity for each of the top two artists, to compare their consistency."""
    return outliers.grouped_box_stats(
        star_song_profiles(spark, data_dir), ["artist"], "popularity"
    )


def star_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of song duration for the top two artists."""
    return distributions.histograms(
        materialize(star_song_profiles(spark, data_dir)), {"duration_min": 30}
    )


def star_duration_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of duration against popularity for each of the top two artists, with shared bin edges."""
    return reports.bin_songs_by_duration_and_popularity(
        star_song_profiles(spark, data_dir)
    )


def star_genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean popularity of the top two artists' songs per genre."""
    by_genre = star_song_profiles(spark, data_dir).groupBy("genre")
    return by_genre.agg(
        count("*").alias("n_songs"), avg("popularity").alias("mean_popularity")
    )


def hit_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hits, non-hits and hit reports, and return each row's cohort."""
    return jobs.analyse_hits(Input(CHART_TRACKS.path_in(data_dir)), Store(spark))


def tracks_sparse_encoding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode chart and delivery records as sparse one-hot vectors, using one saved dictionary fitted on the charts."""
    store = Store(spark, output)
    encoded_tracks = jobs.encode_tracks(
        Input(CHART_TRACKS.path_in(data_dir)), store, store
    )
    return encoded_tracks.union(
        jobs.encode_deliveries(Input(CSV_LINES.path_in(data_dir)), store, store)
    )
