"""The command line: ``python -m tablelens JOB --<input> LOCATION ... --output LOCATION``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tablelens.plans.asteroids import jobs as asteroids
from tablelens.plans.basketball import jobs as basketball
from tablelens.plans.climate import jobs as climate
from tablelens.plans.deliveries import jobs as deliveries
from tablelens.plans.emotions import jobs as emotions
from tablelens.plans.music import jobs as music
from tablelens.runtime import build_session
from tablelens.sources.inputs import INPUT_FORMATS, Input
from tablelens.sources.store import Store
from tablelens.streaming import jobs as streams

JOBS = (
    basketball.report_on_leaders,
    climate.analyse_climate,
    climate.model_impact,
    climate.search_boosting,
    climate.fit_and_estimate_impact,
    climate.estimate_impact,
    music.analyse_hits,
    music.encode_tracks,
    music.encode_deliveries,
    asteroids.compare_hazard_models,
    asteroids.search_forests,
    asteroids.tune_and_score_hazards,
    asteroids.score_hazards,
    emotions.index_folder,
    emotions.prepare_pictures,
    emotions.crop_faces,
    emotions.augment_pictures,
    emotions.oversample_pictures,
    emotions.train_network,
    emotions.classify_by_neighbours,
    emotions.evaluate_on_sample,
    emotions.score_uploads,
    emotions.explain_uploads,
    emotions.explain_by_regions,
    emotions.train_and_explain,
    deliveries.load_table,
    deliveries.ingest_feed,
    streams.refresh_leaderboard,
    streams.track_hazards,
    streams.count_emotions,
    streams.ingest_arrivals,
    streams.judge_deliveries,
    streams.estimate_deliveries,
)


def _flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation, default
) -> None:
    """Add an option for an int, float, str or Literal parameter. Other types can only be set from Python."""
    kwargs = (
        {"required": True}
        if default is inspect.Parameter.empty
        else {"default": default, "help": "%(default)s"}
    )
    if get_origin(annotation) is Literal:
        parser.add_argument(_flag(name), choices=get_args(annotation), **kwargs)
    for value_type in (int, float, str):
        if annotation in (value_type, value_type | None):
            parser.add_argument(_flag(name), type=value_type, **kwargs)


def _add_job_command(subparsers, job: Callable[..., DataFrame]) -> None:
    """Add a subcommand whose options are the job's parameters; a config dataclass adds one option per field."""
    command = job.__name__.replace("_", "-")
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        command, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation in (Input, Store):
            parser.add_argument(_flag(name), required=True, metavar="LOCATION")
            if parameter.annotation is Input:
                parser.add_argument(
                    _flag(f"{name}_format"), choices=INPUT_FORMATS, default="parquet"
                )
        elif is_dataclass(parameter.default):
            for field in fields(parameter.default):
                _add_option(
                    parser,
                    field.name,
                    field.type,
                    getattr(parameter.default, field.name),
                )
        else:
            _add_option(parser, name, parameter.annotation, parameter.default)


def parse(argv: Sequence[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(
        prog="tablelens", description="Run one of the studies or streams."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        _add_job_command(subparsers, job)
    return vars(parser.parse_args(argv))


def run(spark: SparkSession, options: dict) -> DataFrame:
    """Run the job selected in the options returned by `parse`."""
    job_kwargs = {}
    for name, parameter in inspect.signature(options["job"]).parameters.items():
        if parameter.annotation is Input:
            job_kwargs[name] = Input(options[name], options[f"{name}_format"])
        elif parameter.annotation is Store:
            job_kwargs[name] = Store(spark, options[name])
        elif is_dataclass(parameter.default):
            overrides = {
                field.name: options[field.name] for field in fields(parameter.default)
            }
            job_kwargs[name] = replace(parameter.default, **overrides)
        elif name in options:
            job_kwargs[name] = options[name]
    return options["job"](**job_kwargs)


def main() -> None:
    options = parse()
    with build_session(f"tablelens {options['job'].__name__}") as spark:
        run(spark, options).show()
