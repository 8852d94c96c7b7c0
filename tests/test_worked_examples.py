"""Test reports against hand-calculated results on small datasets. Players, artists and songs are fictional."""

import pytest

from tablelens.plans.basketball import reports as basketball
from tablelens.plans.basketball import workbench
from tablelens.plans.music import reports as music
from tablelens.plans.music.tracks import Cohorts
from tablelens.sources.datasets import CHART_TRACKS, PLAYER_SEASONS
from tablelens.sources.tables import create_literal_df
from tests.support import assert_rows_equal

SEASON_COLUMNS = (
    "player_name season age team_abbreviation college country draft_number "
    "pts ts_pct ast_pct player_height player_weight"
)
SEASON_ROWS = [
    ("Ann", "2001-02", 20, "AAA", "North", "USA", "1", 10, 0.5, 0.1, 200, 90),
    ("Ann", "2002-03", 21, "BBB", "North", "USA", "1", 30, 0.6, 0.2, 200, 93),
    ("Ann", "2004-05", 23, "AAA", "North", "USA", " 2", 20, 0.7, 0.3, 203, 96),
    ("Bob", "2001-02", 30, "AAA", "None", "Spain", "Undrafted", 25, 0.5, 0.5, 190, 80),
    (
        "Bob",
        "2002-03",
        31,
        "AAA",
        "None",
        "Spain",
        "Undrafted",
        25,
        0.5,
        0.5,
        190,
        None,
    ),
    ("Cid", "2003-04", 25, "CCC", "North", "Chile", "10", 20, 0.4, 0.1, 210, 110),
    ("Cid", "2003-04", 25, None, "South", "Chile", "10", 10, 0.4, 0.1, 210, 110),
    ("Dee", "2003-04", 22, "DDD", "West", "USA", "30", 3, 0.3, 0.1, 180, 70),
]

# The fixture adds three top-ten filler rows per row here, so these rows are exactly the top popularity quartile.
TRACK_COLUMNS = "artist title country popularity artist_followers energy"
TRACK_ROWS = [
    ("Ava", "One", "USA", 100, "junk", "0.9"),
    ("Ava", "One", "France", 81, "500", "0.7"),
    ("Ava", "Two", "Global", 70, "900", "0.5"),
    ("Ava", "Three", "Spain", 60, "900", "0.1"),
    ("Ben", "Four", "USA", 90, "7e3", "0.3"),
    ("Ben", "Four", "Japan", 89, "1", "1d"),
    ("Ben", "Four", None, 85, "1", "0.8"),
    ("Ben", "Four", "France", 86, "1", None),
    ("Ben", "Five", "Global", 72.5, "1", "0.2"),
    ("Ava - Ben", "Six", "Norway", 55, None, "0.4"),
]


def create_dataset_df(spark, dataset, records):
    records_with_ids = [
        record | {"row_id": row_id} for row_id, record in enumerate(records)
    ]
    return create_literal_df(
        spark,
        [list(map(record.get, dataset.columns)) for record in records_with_ids],
        dataset.ddl,
    )


@pytest.fixture(scope="module")
def seasons_and_leaders(spark):
    seasons_df = create_dataset_df(
        spark,
        PLAYER_SEASONS,
        [dict(zip(SEASON_COLUMNS.split(), row)) for row in SEASON_ROWS],
    )
    return seasons_df, basketball.build_leaderboard(seasons_df, size=3)


@pytest.fixture(scope="module")
def hits(spark):
    defaults = dict(
        album_single="single",
        album="Album",
        genre_new="pop",
        release_date="2020-1-5",
        top10_dummy=1,
    )
    records = [defaults | dict(zip(TRACK_COLUMNS.split(), row)) for row in TRACK_ROWS]
    records += [
        defaults | {"artist": "Cy", "title": f"Filler {index}", "popularity": index}
        for index in range(30)
    ]
    records += [
        defaults
        | {
            "artist": "Cy",
            "title": "Never in a top ten",
            "popularity": 999,
            "top10_dummy": 0,
        }
    ]
    return Cohorts.fit(create_dataset_df(spark, CHART_TRACKS, records)).hits


def test_leaderboard_ranks_players_by_weighted_score(seasons_and_leaders):
    # Bob: 0.4 * 25 + 0.2 * (0.5 + 0.5 + 0). Ann: 8 + 0.2 * (0.6 + 0.2 + 20 / 4). Cid: 6 + 0.2 * (0.5 + 15 / 20).
    assert_rows_equal(
        seasons_and_leaders[1], [(1, "Bob", 10.2), (2, "Ann", 9.16), (3, "Cid", 6.25)]
    )


def test_profiles_compare_players_to_leaderboard_means(seasons_and_leaders):
    # The leaders' mean height is (190 + 201 + 210) / 3, and their mean weight is (80 + 93 + 110) / 3.
    expected = [
        (
            1,
            "Bob",
            10.2,
            "None",
            "Spain",
            190.0,
            200.33,
            -10.33,
            80.0,
            94.33,
            -14.33,
            2,
            1,
            "AAA",
            25.0,
        ),
        (
            2,
            "Ann",
            9.16,
            "North",
            "USA",
            201.0,
            200.33,
            0.67,
            93.0,
            94.33,
            -1.33,
            3,
            2,
            "AAA, BBB",
            20.0,
        ),
        (
            3,
            "Cid",
            6.25,
            "South",
            "Chile",
            210.0,
            200.33,
            9.67,
            110.0,
            94.33,
            15.67,
            1,
            1,
            "CCC",
            15.0,
        ),
    ]
    assert_rows_equal(basketball.profiles(*seasons_and_leaders), expected)


def test_peak_seasons_match_in_dataframe_api_and_sql(spark, seasons_and_leaders):
    # Ann's seasons score 4 + 0.2 * 10.6, 12 + 0.2 * 30.8 and 8 + 0.2 * 11. Bob's are tied. The mean peak age is 25.33.
    expected = [
        (1, "Bob", "2001-02", 30.0, 10.2, None, 10.2, 25, "above"),
        (2, "Ann", "2002-03", 21.0, 18.16, 6.12, 10.2, 25, "below"),
        (3, "Cid", "2003-04", 25.0, 6.25, None, None, 25, "below"),
    ]
    assert_rows_equal(basketball.peak_seasons(*seasons_and_leaders), expected)
    workbench.register_sql_objects(seasons_and_leaders[0])
    assert_rows_equal(spark.sql(workbench.PEAK_SEASONS_SQL, {"size": 3}), expected)


def test_counts_leaders_by_college_and_team(seasons_and_leaders):
    assert_rows_equal(
        basketball.by_college(*seasons_and_leaders), [("North", 2), ("South", 1)]
    )
    assert_rows_equal(
        basketball.by_team(*seasons_and_leaders),
        [("AAA", 2), ("BBB", 1), ("CCC", 1), (None, 1)],
    )


def test_ranks_artists_by_each_criterion(hits):
    ava = ("Ava", 4, 3, 500.0)
    ben = ("Ben", 5, 2, 7000.0)
    duo = ("Ava - Ben", 1, 1, None)
    by_hits = (ava, ben, duo)
    by_reach = (ben, ava, duo)
    rankings = {
        "appearances": by_reach,
        "unique_hits": by_hits,
        "hits_first": by_hits,
        "followers_first": by_reach,
    }
    expected = [
        (name, rank, *artist)
        for name, ranking in rankings.items()
        for rank, artist in enumerate(ranking, 1)
    ]
    assert_rows_equal(music.artist_rankings(hits), expected)


def test_averages_features_across_overlapping_market_cohorts(hits):
    # USA: 0.9, 0.3. Europe: 0.7, 0.1, 0.4. Global: 0.5, 0.2. Non-Europe: USA and Global values plus 0.8 (null country).
    cohorts_df = music.market_cohorts(hits).select(
        "feature", "hits_usa", "hits_europe", "hits_other", "hits_global"
    )
    assert_rows_equal(cohorts_df.dropna(thresh=2), [("energy", 0.6, 0.4, 0.54, 0.35)])
    assert cohorts_df.count() == 8


def test_compares_top_songs_of_top_two_artists(hits):
    # Mean popularity: "One" 90.5, "Four" 87.5, "Two" 70, "Five" 72.5. Half-even rounding is applied after subtraction.
    expected = [(1, "Ava", "Ben", 90, 88, 3), (2, "Ava", "Ben", 70, 72, -2)]
    assert_rows_equal(
        music.compare_top_songs(hits, music.get_top_two_artists(hits)), expected
    )
