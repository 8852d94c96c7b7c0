"""End-to-end tests that run jobs through the CLI with each input format."""

import pytest

from tablelens import cli
from tablelens.plans.basketball import sql as basketball
from tablelens.plans.basketball.jobs import REPORTS
from tablelens.plans.climate import sql as climate
from tablelens.plans.deliveries import sql as deliveries
from tablelens.plans.music import sql as music
from tablelens.plans.music.jobs import HIT_REPORTS
from tablelens.sources.datasets import CHART_TRACKS, COUNTRY_SHAPES, PLAYER_SEASONS
from tablelens.sources.tables import load
from tests.support import assert_matches_sql, assert_rows_equal, run_sql, table


def run_job(store, *args):
    return cli.run(store.spark, cli.parse([*map(str, args), "--output", store.root]))


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit):
        cli.parse([job.__name__.replace("_", "-"), "--help"])
    assert "--output LOCATION" in capsys.readouterr().out


def test_job_settings_are_exposed_as_cli_options():
    options = cli.parse(
        "train-network --images a --output b --architecture full --learning-rate 1e-4".split()
    )
    assert (options["architecture"], options["learning_rate"], options["epochs"]) == (
        "full",
        1e-4,
        40,
    )


def test_leader_reports_from_catalog_table_are_idempotent(spark, store, awkward_dir):
    load(spark, awkward_dir, PLAYER_SEASONS).createOrReplaceTempView("seasons")
    for _ in range(2):
        run_job(
            store,
            "report-on-leaders",
            "--seasons",
            "seasons",
            "--seasons-format",
            "table",
        )
    for name in REPORTS:
        assert_matches_sql(
            store.read(name), awkward_dir, getattr(basketball, name.upper())
        )
    assert_matches_sql(
        spark.sql("SELECT * FROM player_leaderboard"),
        awkward_dir,
        basketball.PLAYER_LEADERBOARD,
    )


def test_climate_analysis_from_csv_matches_table_input(store, tiny_dir, tmp_path):
    observations = (
        table(tiny_dir, "crop_climate").sort_by("row_id").drop_columns("row_id")
    )
    observations.to_pandas(integer_object_nulls=True).to_csv(
        tmp_path / "climate.csv", index=False
    )
    input_args = [
        "--observations",
        tmp_path / "climate.csv",
        "--shapes",
        COUNTRY_SHAPES.path_in(tiny_dir),
    ]
    trends_df = run_job(
        store, "analyse-climate", *input_args, "--observations-format", "csv"
    )
    assert_matches_sql(trends_df, tiny_dir, climate.CLIMATE_ANALYSIS_JOB)
    assert_matches_sql(store.read("statistics"), tiny_dir, climate.CLIMATE_DESCRIBE)
    flags_df = store.read("observations").select(
        "economic_impact_million_usd", "high_impact"
    )
    assert_rows_equal(
        flags_df,
        run_sql(tiny_dir, climate.HIGH_IMPACT_FLAGS).select(["impact", "high_impact"]),
    )
    assert store.read("column_profile").count() == 16


def test_hit_analysis_writes_cohorts_and_reports(store, awkward_dir):
    cohorts_df = run_job(
        store, "analyse-hits", "--tracks", CHART_TRACKS.path_in(awkward_dir)
    )
    sizes = dict(cohorts_df.groupBy("cohort").count().collect())
    assert (store.read("hits").count(), store.read("non_hits").count()) == (
        sizes["hit"],
        sizes["non_hit"],
    )
    assert_matches_sql(
        store.read("column_profile"), awkward_dir, music.TRACKS_COLUMN_PROFILE
    )
    for name in HIT_REPORTS:
        assert_matches_sql(store.read(name), awkward_dir, getattr(music, name.upper()))


def test_feed_ingestion_from_csv_directory_matches_lines_table(
    store, sample_dir, tmp_path
):
    lines_pdf = table(sample_dir, "csv_lines").to_pandas().sort_values("line_no")
    for file_name, file_lines in lines_pdf.groupby("file_name").line_text:
        (tmp_path / file_name).parent.mkdir(exist_ok=True)
        (tmp_path / file_name).write_text("\n".join(file_lines), encoding="utf-8")
    input_args = ["--deliveries", tmp_path / "tracks", "--deliveries-format", "csv"]
    ingested_df = run_job(store, "ingest-feed", "--feed", "tracks", *input_args)
    ingested_df = ingested_df.selectExpr(
        "'tracks/' || file_name AS file_name", *ingested_df.columns[1:]
    )
    assert_matches_sql(ingested_df, sample_dir, deliveries.TRACKS_CSV_INGEST)
