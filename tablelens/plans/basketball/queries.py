"""Basketball analysis queries that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tablelens.plans.basketball import jobs, reports, workbench
from tablelens.sources.datasets import PLAYER_SEASONS
from tablelens.sources.inputs import Input
from tablelens.sources.store import Store
from tablelens.sources.tables import load

LEADER_COUNTRIES_SQL = f"""
    WITH origins AS (
        SELECT /*+ BROADCAST(leaders) */ DISTINCT seasons.country, leaders.rank
        FROM {{seasons}} AS seasons JOIN {reports.LEADERBOARD_VIEW} AS leaders USING (player_name)
        WHERE seasons.country IS NOT NULL
    )
    SELECT country, count(*) AS nb_of_players, min(rank) AS best_rank FROM origins GROUP BY country
"""


def _load_seasons_and_leaders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    seasons = load(spark, data_dir, PLAYER_SEASONS)
    return seasons, reports.build_leaderboard(seasons)


def player_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 players by a weighted score of points, shooting, assists and draft value."""
    return reports.build_leaderboard(load(spark, data_dir, PLAYER_SEASONS))


def leader_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top player's height, weight, background and career statistics."""
    return reports.profiles(*_load_seasons_and_leaders(spark, data_dir))


def leader_peak_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top player's peak season and age."""
    return reports.peak_seasons(*_load_seasons_and_leaders(spark, data_dir))


def leaders_by_college(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count top players by college."""
    return reports.by_college(*_load_seasons_and_leaders(spark, data_dir))


def leaders_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count top players by team."""
    return reports.by_team(*_load_seasons_and_leaders(spark, data_dir))


def leaders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count top players by country, using Spark SQL on the leaderboard temp view."""
    seasons, _ = _load_seasons_and_leaders(spark, data_dir)
    return spark.sql(LEADER_COUNTRIES_SQL, seasons=seasons)


def player_season_scores_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank every player's seasons in Spark SQL, and register the result as a temp view."""
    return workbench.register_sql_objects(load(spark, data_dir, PLAYER_SEASONS))


def leader_peak_seasons_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Spark SQL equivalent of `leader_peak_seasons` on the season scores temp view."""
    player_season_scores_sql(spark, data_dir)
    return spark.sql(workbench.PEAK_SEASONS_SQL, {"size": reports.LEADERBOARD_SIZE})


def leader_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the leaderboard and its four reports, and return one summary metric per row."""
    return jobs.report_on_leaders(Input(PLAYER_SEASONS.path_in(data_dir)), Store(spark))
