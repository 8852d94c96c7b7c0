"""Tests for sampled and approximate hit-song queries. Exact queries are checked against their reference SQL."""

import pytest

from tablelens.operators.quantiles import QUARTILES
from tablelens.plans.music import queries, sql
from tablelens.sources.datasets import AUDIO_FEATURES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_sorted_pandas,
    run_sql,
)


@pytest.fixture
def tracks(data_dir):
    cleaned_pdf = run_sql(data_dir, sql.TRACKS_CLEAN).to_pandas().set_index("row_id")
    return cleaned_pdf.join(
        run_sql(data_dir, sql.HIT_ANALYSIS_JOB).to_pandas().set_index("row_id").cohort
    )


def group_tracks_by_scope(tracks):
    return {("all", None): tracks} | {
        ("country", country): group for country, group in tracks.groupby("country")
    }


def test_hits_are_compared_with_single_equal_sized_non_hit_sample(
    spark, data_dir, tracks
):
    hits_pdf = tracks[tracks.cohort == "hit"]
    draws_pdf = to_sorted_pandas(queries.non_hit_resample(spark, data_dir), "draw_no")
    sampled_pdf = tracks.loc[draws_pdf.row_id]
    assert draws_pdf.draw_no.tolist() == list(range(1, len(hits_pdf) + 1)) and set(
        sampled_pdf.cohort
    ) == {"non_hit"}
    assert draws_pdf.title.tolist() == sampled_pdf.title.tolist()
    expected = [
        (feature, len(hits_pdf), hits_pdf[feature].mean(), sampled_pdf[feature].mean())
        for feature in AUDIO_FEATURES
    ]
    assert_rows_equal(queries.hits_vs_rest(spark, data_dir), expected)


def test_approx_quartiles_are_within_one_rank(spark, data_dir, tracks):
    tracks_by_scope = group_tracks_by_scope(tracks[tracks.popularity.notna()])
    for row in queries.tracks_quantiles_approx(spark, data_dir).collect():
        values = tracks_by_scope.pop((row.scope, row.country)).popularity
        assert (row.n, row.min, row.max) == (len(values), values.min(), values.max())
        for probability, estimate in zip(QUARTILES, (row.q1, row.median, row.q3)):
            assert (values < estimate).sum() <= probability * row.n + 1
            assert (values > estimate).sum() <= (1 - probability) * row.n + 1
    assert not tracks_by_scope


def test_approx_distinct_counts_are_within_three_percent(spark, data_dir, tracks):
    tracks_by_scope = group_tracks_by_scope(tracks)
    for scope, country, n_rows, *estimates in queries.tracks_distinct_approx(
        spark, data_dir
    ).collect():
        group = tracks_by_scope.pop((scope, country))
        assert n_rows == len(group)
        assert estimates == pytest.approx(
            group[["title", "artist", "album"]].nunique().tolist(), rel=0.03
        )
    assert not tracks_by_scope


@pytest.mark.parametrize(
    "name",
    ["hit_analysis_job", "duration_popularity_density", "artist_popularity_boxes"],
)
def test_results_match_sql_when_lookups_exceed_broadcast_threshold(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("tablelens.operators.joins.BROADCAST_BYTES", 0)
    assert_matches_sql(
        getattr(queries, name)(spark, awkward_dir),
        awkward_dir,
        getattr(sql, name.upper()),
    )
