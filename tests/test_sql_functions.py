"""Check that registered SQL functions match their equivalent Column expressions."""

import math
import re

import pytest
from pyspark.sql.functions import lit

from tablelens.functions import dates, numbers, parsing
from tablelens.functions.registry import register_functions
from tablelens.plans.basketball import queries, workbench
from tests.support import assert_rows_equal, get_physical_plan

EDGE_CASE_DOUBLES = [
    None,
    0.0,
    1.005,
    -2.675,
    2.5,
    3.5,
    0.1 + 0.2,
    1e300,
    math.nan,
    math.inf,
    -math.inf,
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " 12 ",
    "+7",
    "1d",
    "1e3",
    "1e999",
    ".5",
    "0,52",
    "inf",
    "7\n",
    "9" * 20,
    "2019",
    "1500-01-01",
]
EDGE_CASE_STRINGS += ["2019-02-30", *(f"2020-{month}-5" for month in range(1, 13))]


@pytest.fixture(scope="module")
def cells(spark):
    register_functions(spark)
    return spark.createDataFrame(
        [(value, text) for value in EDGE_CASE_DOUBLES for text in EDGE_CASE_STRINGS],
        "x double, t string",
    )


def test_sql_functions_match_column_expressions(cells):
    sql_to_column = {
        "finite(x)": numbers.finite_or_null("x"),
        "round_half_up(x, 2)": numbers.round_half_up("x", 2),
        "round_half_even(x, 0)": numbers.round_half_even("x", 0),
        "ratio_or_zero(1, x)": numbers.ratio_or_zero(lit(1), "x"),
        "parse_double(t)": parsing.parse_double("t"),
        "parse_integer(t)": parsing.parse_integer("t"),
        "parse_date(t)": parsing.parse_date("t"),
        "season_of(parse_date(t))": dates.season_of(parsing.parse_date("t")),
    }
    assert_rows_equal(
        cells.selectExpr("*", *sql_to_column),
        cells.select("*", *sql_to_column.values()),
        tolerance=0,
    )


def test_weighted_score_is_callable_from_sql_without_python_udfs(spark, tiny_dir):
    queries.player_season_scores_sql(spark, tiny_dir)
    sql_prefix = "SELECT weighted_score(20, 0.6, 0.2, draft_position(' 4')), weighted_score(20, NULL, 0.2, 1), "
    assert_rows_equal(
        spark.sql(
            sql_prefix + "weighted_score(25, 0.5, 0.5, draft_position('Undrafted'))"
        ),
        [(9.16, None, 10.2)],
    )
    plan = get_physical_plan(spark.sql(workbench.SEASON_SCORES_SQL))
    assert not re.search("Python|Arrow|raise_error", plan) and "partial_avg" in plan
