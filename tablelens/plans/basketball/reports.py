"""The player leaderboard and the four reports derived from it.

Each report takes the season rows and a leaderboard. The leaderboard has at most ``size`` rows, so it
is broadcast, and only the leaders' rows are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    collect_set,
    count_distinct,
    desc_nulls_last,
    when,
)

from tablelens.functions.columns import alias_all, nulls_last_key
from tablelens.functions.numbers import (
    finite_or_null,
    ratio_or_zero,
    round_half_even,
    round_half_up,
    weighted_sum,
)
from tablelens.operators.aggregates import aggregate_over_top_n, concat_distinct
from tablelens.operators.joins import join_null_safe
from tablelens.operators.ranking import find_peak_periods, top_n
from tablelens.runtime import materialize

LEADERBOARD_SIZE = 15
LEADERBOARD_VIEW = "player_leaderboard"

# Score weights for points, true shooting, assists and points per draft position.
SCORE_WEIGHTS = (0.4, 0.2, 0.2, 0.2)
DRAFT_POSITION_PATTERN = r"^ *[0-9]{1,9} *\z"
NO_COLLEGE = "None"


def weighted_score() -> Column:
    """Return an aggregate expression that scores a group of season rows, rounded to two decimal places.

    Draft positions are summed over the rows, so the last term favours short careers. That term is 0
    for undrafted players.
    """
    points, shooting, assists = (
        avg(finite_or_null(column)) for column in ("pts", "ts_pct", "ast_pct")
    )
    draft_number = col("draft_number")
    draft_total = F.sum(
        when(
            draft_number.rlike(DRAFT_POSITION_PATTERN), draft_number.try_cast("bigint")
        )
    )
    terms = (points, shooting, assists, ratio_or_zero(points, draft_total))
    return round_half_up(weighted_sum(zip(terms, SCORE_WEIGHTS)), 2).alias(
        "weighted_score"
    )


def get_top_players(scores: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``size`` players by rounded score, breaking ties by name."""
    sort_order = [desc_nulls_last("weighted_score"), asc_nulls_last("player_name")]
    return top_n(scores, sort_order, size).select(
        "rank", "player_name", "weighted_score"
    )


def update_top_players(leaders: DataFrame, updates: DataFrame, size: int) -> DataFrame:
    """Incrementally update a `get_top_players` result by upserting the changed scores.

    Unchanged scores below the previous last place are unknown, so the result is cut off there and may shrink.
    """
    leaders, updates = (
        df.select("player_name", "weighted_score") for df in (leaders, updates)
    )
    sort_key = nulls_last_key(-col("weighted_score"), "player_name")
    merged_df = join_null_safe(
        leaders, updates.select("player_name"), ["player_name"], "left_anti"
    ).union(updates)
    return get_top_players(
        merged_df.filter(sort_key <= leaders.agg(F.max(sort_key)).scalar()), size
    )


def build_leaderboard(seasons: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Materialize the leaderboard and register it as a temp view for SQL queries in this session."""
    leaders = materialize(
        get_top_players(seasons.groupBy("player_name").agg(weighted_score()), size)
    )
    leaders.createOrReplaceTempView(LEADERBOARD_VIEW)
    return leaders


def _join_leader_seasons(seasons: DataFrame, leaders: DataFrame) -> DataFrame:
    return seasons.join(broadcast(leaders), "player_name")


def profiles(seasons: DataFrame, leaders: DataFrame) -> DataFrame:
    """Summarise each leader's background and career, and compare their height and weight with the leaderboard mean."""
    aggregations = {
        "college": F.max("college"),
        "origin": F.max("country"),
        "height": avg(finite_or_null("player_height")),
        "weight": avg(finite_or_null("player_weight")),
        "seasons_played": count_distinct("season"),
        "nb_of_teams": F.size(collect_set("team_abbreviation")).cast("bigint"),
        "teams": concat_distinct("team_abbreviation"),
        "avg_points": round_half_up(avg(finite_or_null("pts")), 2),
    }
    careers = (
        _join_leader_seasons(seasons, leaders)
        .groupBy(*leaders.columns)
        .agg(*alias_all(aggregations))
    )
    measurement_cols = {}
    for column in ("height", "weight"):
        player_value = col(column)
        mean = aggregate_over_top_n(avg(column))
        measurement_cols |= {
            column: player_value,
            f"avg_{column}": mean,
            f"{column}_diff": player_value - mean,
        }
    measurement_cols = [
        round_half_up(value, 2).alias(name) for name, value in measurement_cols.items()
    ]
    career_cols = ["seasons_played", "nb_of_teams", "teams", "avg_points"]
    return careers.select(
        *leaders.columns, "college", "origin", *measurement_cols, *career_cols
    )


def peak_seasons(seasons: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return each leader's best season, adjacent recorded seasons' scores, and peak age versus the leaderboard mean."""
    player_cols = ["rank", "player_name"]
    period_cols = ["season", "age"]
    df = _join_leader_seasons(
        seasons.withColumn("age", finite_or_null("age")), leaders.select(*player_cols)
    )
    peaks = find_peak_periods(
        df.groupBy(*player_cols, *period_cols).agg(weighted_score()),
        player_cols,
        period_cols,
        "weighted_score",
    )
    mean_age = aggregate_over_top_n(avg("age"))
    return peaks.select(
        *player_cols,
        col("season").alias("best_season"),
        col("age").alias("best_age"),
        col("weighted_score").alias("best_score"),
        "score_before",
        "score_after",
        round_half_even(mean_age, 0).try_cast("int").alias("average_best_age"),
        when(col("age") > mean_age, "above").otherwise("below").alias("age_vs_average"),
    )


def by_college(seasons: DataFrame, leaders: DataFrame) -> DataFrame:
    """Count the leaders who attended each college."""
    college_seasons = _join_leader_seasons(
        seasons.filter(col("college") != NO_COLLEGE), leaders
    )
    return college_seasons.groupBy("college").agg(
        count_distinct("player_name").alias("nb_of_players")
    )


def by_team(seasons: DataFrame, leaders: DataFrame) -> DataFrame:
    """Count the leaders who have played for each team."""
    team_groups = _join_leader_seasons(seasons, leaders).groupBy(
        col("team_abbreviation").alias("team")
    )
    return team_groups.agg(count_distinct("player_name").alias("nb_of_top_players"))
