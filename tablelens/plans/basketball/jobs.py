"""End-to-end job that builds and writes the basketball reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablelens.operators.joins import union_with_source
from tablelens.plans.basketball import reports
from tablelens.runtime import map_concurrently
from tablelens.sources.datasets import PLAYER_SEASONS
from tablelens.sources.inputs import Input
from tablelens.sources.store import Store

# Output table name -> (builder taking seasons and leaders, summary item column, summary value column).
REPORTS = {
    "player_leaderboard": (lambda _, leaders: leaders, "player_name", "weighted_score"),
    "leader_profiles": (reports.profiles, "player_name", "avg_points"),
    "leader_peak_seasons": (reports.peak_seasons, "player_name", "best_score"),
    "leaders_by_college": (reports.by_college, "college", "nb_of_players"),
    "leaders_by_team": (reports.by_team, "team", "nb_of_top_players"),
}


def report_on_leaders(seasons: Input, output: Store) -> DataFrame:
    """Compute the leaderboard once and write it along with its four reports.

    Returns a summary with the ``item`` and ``value`` of every row written.
    """
    seasons_df = seasons.read(PLAYER_SEASONS, output)
    leaders = reports.build_leaderboard(seasons_df)

    def write_report(name: str) -> DataFrame:
        build_report, item_col, value_col = REPORTS[name]
        report_df = output.write(name, build_report(seasons_df, leaders))
        return report_df.select(
            col(item_col).alias("item"), col(value_col).cast("double").alias("value")
        )

    return union_with_source(
        dict(zip(REPORTS, map_concurrently(output.spark, write_report, REPORTS))),
        "report",
    )
