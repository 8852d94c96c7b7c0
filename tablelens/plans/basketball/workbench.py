"""Spark SQL interface to the basketball analysis: SQL functions, temp views and two queries."""

from pyspark.sql import DataFrame

from tablelens.functions.registry import (
    GENERAL_FUNCTIONS,
    SqlFunction,
    register_functions,
)
from tablelens.plans.basketball.reports import DRAFT_POSITION_PATTERN, SCORE_WEIGHTS
from tablelens.runtime import materialize

SEASONS_VIEW = "player_seasons"
SCORES_VIEW = "player_season_scores"

_SCORE_TERMS = ("points", "shooting", "assists", "ratio_or_zero(points, draft_total)")

SCORE_FUNCTIONS = (
    SqlFunction(
        "draft_position(draft_number STRING) RETURNS BIGINT",
        "The position of a draft number of one to nine digits; null for any other text, such as Undrafted.",
        f"CASE WHEN draft_number RLIKE r'{DRAFT_POSITION_PATTERN}' THEN try_cast(draft_number AS BIGINT) END",
    ),
    SqlFunction(
        "weighted_score(points DOUBLE, shooting DOUBLE, assists DOUBLE, draft_total BIGINT) RETURNS DOUBLE",
        "The score of three means and the sum of the draft positions, to two places; null if a mean is.",
        f"round_half_up({' + '.join(f'{term} * {weight}D' for term, weight in zip(_SCORE_TERMS, SCORE_WEIGHTS))}, 2)",
    ),
)

WEIGHTED_SCORE_EXPR = """weighted_score(
    avg(finite(pts)), avg(finite(ts_pct)), avg(finite(ast_pct)), sum(draft_position(draft_number)))"""

# Aggregate first, so the window functions process one row per player, season and age regardless of record count.
SEASON_SCORES_SQL = f"""
    WITH periods AS (
        SELECT player_name, season, known_age AS age, {WEIGHTED_SCORE_EXPR} AS weighted_score
        FROM (SELECT *, finite(age) AS known_age FROM {SEASONS_VIEW})
        GROUP BY player_name, season, known_age
    ), careers AS (
        SELECT player_name, row_number() OVER career AS period_no, season, age, weighted_score,
               lag(weighted_score) OVER career AS score_before, lead(weighted_score) OVER career AS score_after
        FROM periods
        WINDOW career AS (PARTITION BY player_name ORDER BY season NULLS LAST, age NULLS LAST)
    )
    SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY weighted_score DESC, period_no) AS score_rank
    FROM careers
"""

# The named parameter `size` sets the number of leaders.
PEAK_SEASONS_SQL = f"""
    WITH leaders AS (
        SELECT player_name, row_number() OVER (ORDER BY score DESC, player_name NULLS LAST) AS rank
        FROM (
            SELECT player_name, {WEIGHTED_SCORE_EXPR} AS score FROM {SEASONS_VIEW}
            GROUP BY player_name ORDER BY score DESC, player_name NULLS LAST LIMIT :size
        )
    ), peaks AS (
        SELECT /*+ BROADCAST(leaders) */ *, avg(age) OVER () AS mean_age
        FROM {SCORES_VIEW} JOIN leaders USING (player_name)
        WHERE score_rank = 1
    )
    SELECT rank, player_name, season AS best_season, age AS best_age, weighted_score AS best_score,
           score_before, score_after, try_cast(round_half_even(mean_age, 0) AS INT) AS average_best_age,
           if(age > mean_age, 'above', 'below') AS age_vs_average
    FROM peaks
"""


def register_sql_objects(seasons: DataFrame) -> DataFrame:
    """Register the SQL scoring functions, plus temp views of the season rows and materialized period scores.

    Returns the period scores. A period groups a player's rows with the same season and age.
    """
    spark = seasons.sparkSession
    register_functions(spark, [*GENERAL_FUNCTIONS, *SCORE_FUNCTIONS])
    seasons.createOrReplaceTempView(SEASONS_VIEW)
    materialize(spark.sql(SEASON_SCORES_SQL)).createOrReplaceTempView(SCORES_VIEW)
    return spark.table(SCORES_VIEW)
