"""End-to-end jobs for the hit song analysis pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tablelens.functions.columns import number
from tablelens.ml.dictionary import SparseEncoding, fit_dictionary, get_sparse_indices
from tablelens.operators.profiling import column_profile
from tablelens.plans.deliveries.jobs import ingest_feed
from tablelens.plans.music import reports
from tablelens.plans.music.tracks import Cohorts
from tablelens.runtime import map_concurrently, run_concurrently
from tablelens.sources.datasets import CHART_TRACKS
from tablelens.sources.inputs import Input
from tablelens.sources.store import Store

CATEGORICAL_COLUMNS = ("country", "genre", "artist", "album")
HIT_REPORTS = {
    "hit_release_seasons": reports.release_seasons,
    "hit_genre_ranking": reports.genre_ranking,
    "hit_genres_by_country": reports.genres_by_country,
    "hit_market_cohorts": reports.market_cohorts,
    "top_hit_artists": reports.artist_rankings,
}


def analyse_hits(tracks: Input, output: Store) -> DataFrame:
    """Clean the chart rows and write the hits, the non-hits, and hit reports by season, genre, market and artist.

    Reports read the saved hits table to avoid rescanning the full input. Returns each row's cohort.
    """
    raw_df = tracks.read(CHART_TRACKS, output)
    cohorts = Cohorts.fit(raw_df)

    def write_hits_and_reports() -> None:
        hits = output.write("hits", cohorts.hits)
        map_concurrently(
            output.spark,
            lambda name: output.write(name, HIT_REPORTS[name](hits)),
            HIT_REPORTS,
        )

    run_concurrently(
        output.spark,
        write_hits_and_reports,
        lambda: output.write("non_hits", cohorts.non_hits),
        lambda: output.write("column_profile", column_profile(raw_df)),
    )
    threshold = number(cohorts.threshold).alias("threshold")
    return cohorts.labelled.select(
        "row_id", "title", "popularity", threshold, "cohort", "release_season"
    )


def encode_tracks(tracks: Input, model: Store, output: Store) -> DataFrame:
    """Index the country, genre, artist and album values and write the chart rows as sparse one-hot vectors.

    The fitted dictionary is saved as a table in the model store. Returns each row's ``indices``.
    """
    tracks_df = tracks.read(CHART_TRACKS, output)
    model.write("dictionary", fit_dictionary(tracks_df, CATEGORICAL_COLUMNS))
    records = tracks_df.select(
        lit(CHART_TRACKS.name).alias("source"),
        col("row_id").alias("record_no"),
        *CATEGORICAL_COLUMNS
    )
    return _publish_encoded(records, "encoded_tracks", model, output)


def encode_deliveries(deliveries: Input, model: Store, output: Store) -> DataFrame:
    """Write valid chart delivery records as sparse vectors, encoded with the dictionary in the model store.

    Categories not seen in the chart data set no vector entry. Returns each record's ``indices``.
    """
    valid_df = ingest_feed(deliveries, "tracks", output).filter("status = 'ok'")
    records = valid_df.selectExpr(
        "file_name AS source", "line_no AS record_no", *CATEGORICAL_COLUMNS
    )
    return _publish_encoded(records, "encoded_deliveries", model, output)


def _publish_encoded(
    records: DataFrame, table_name: str, model: Store, output: Store
) -> DataFrame:
    encoding = SparseEncoding.from_table(model.read("dictionary"))
    stored_df = output.write(
        table_name, encoding.transform(records).drop(*CATEGORICAL_COLUMNS)
    )
    vector_columns = {
        "n_features": lit(encoding.n_features),
        "indices": get_sparse_indices("features"),
    }
    return stored_df.withColumns(vector_columns).drop("features")
