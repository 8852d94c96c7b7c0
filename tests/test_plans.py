"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tablelens.plans.asteroids import queries as asteroids
from tablelens.plans.basketball import queries as basketball
from tablelens.plans.climate import queries as climate
from tablelens.plans.music import queries as music
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(spark, tiny_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    yield lambda query: get_physical_plan(query(spark, tiny_dir))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "query",
    [
        music.tracks_clean,
        music.followers_popularity_scaled,
        climate.high_impact_flags,
        asteroids.neo_train_test_split,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, query):
    assert not re.search(
        r"\bExchange\b|Python|Arrow|NestedLoop|Cartesian", plan_of(query)
    )


@pytest.mark.parametrize("query", [music.tracks_clean])
def test_wide_projection_codegen_stays_within_jit_method_size_limit(
    spark, tiny_dir, query
):
    """The JVM does not JIT-compile methods over 8,000 bytes, which makes the whole scan several times slower."""
    result_df = query(spark, tiny_dir)
    result_df.collect()
    stages = result_df._jdf.queryExecution().debug().codegenToSeq()
    assert (
        0
        < max(
            stages.apply(index)._3().maxMethodCodeSize()
            for index in range(stages.size())
        )
        <= 8000
    )


def test_hit_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(music.artist_top_titles)
    assert "EqualTo(top10_dummy,1)" in plan and "GreaterThanOrEqual(popularity," in plan
    assert (
        "ReadSchema: struct<title:string,artist:string,popularity:double,top10_dummy:int>"
        in plan
    )


def test_seasons_are_broadcast_joined_with_leaders_before_any_shuffle(plan_of):
    assert not re.search(
        r"\bExchange\b",
        plan_of(basketball.leaders_by_team).split("BroadcastHashJoin")[1],
    )
