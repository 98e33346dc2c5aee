"""Command-line interface: one subcommand per job, with its keyword-only parameters as options."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from datetime import date, datetime, timedelta
from enum import Enum
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewrank.jobs import archive, boards, hourly, rankings, sketches, totals, upkeep
from viewrank.plans import catalog
from viewrank.session import build_session
from viewrank.sources.connections import load_connection_settings
from viewrank.streaming import counters, intake, lateness, leaderboards, serving, system
from viewrank.streaming.runner import await_all_terminated

JOBS: tuple[Callable[..., Any], ...] = (
    system.run_system,
    system.filter_and_count,
    intake.ingest_requests,
    intake.filter_self_views,
    counters.count_totals,
    counters.count_hourly,
    counters.count_periods,
    lateness.log_hourly_changes,
    lateness.report_late_views,
    leaderboards.track_window_leaders,
    leaderboards.track_all_time_leaders,
    leaderboards.track_sliding_leaders,
    leaderboards.track_top_items,
    serving.serve_calls,
    rankings.top_videos,
    rankings.answer_call,
    rankings.rank_hourly,
    rankings.answer_call_log,
    rankings.query_counts,
    boards.refresh_boards,
    boards.load_boards,
    boards.read_boards,
    hourly.reload_hourly,
    hourly.upsert_epochs,
    hourly.backfill_hourly,
    totals.add_feed,
    totals.advance_totals,
    archive.republish_archive,
    sketches.top_items,
    sketches.store_daily_sketches,
    sketches.weekly_sketches,
    upkeep.load_table,
    upkeep.show_table,
    upkeep.list_leftovers,
    catalog.run_query,
)

_PREVIEW_ROWS = 100


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90 minutes``."""
    match = re.fullmatch(r"(\d+) *(second|minute|hour|day|week)s?", text)
    if match is None:
        raise ValueError(f"{text!r} is not a duration")
    return timedelta(**{f"{match[2]}s": int(match[1])})


_ARGUMENT_PARSERS = {
    timedelta: duration,
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "viewrank", description="Count views and rank videos."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            conflict_handler="resolve",
        )
        subparser.set_defaults(job=job)
        for parameter in _get_keyword_parameters(job):
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
        subparser.add_argument(
            "--connection-settings", help="a file of jdbc and kafka properties"
        )
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--save", help="write the whole result to this new Parquet folder"
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job to completion. Without ``--save``, print the first rows of its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("viewrank").setLevel(logging.INFO)
    job_kwargs = {
        parameter.name: _get_option_value(parameter, options)
        for parameter in _get_keyword_parameters(options.job)
    }
    spark = spark or build_session(f"viewrank {options.job.__name__}")
    load_connection_settings(spark, options.connection_settings)
    result = options.job(spark, **job_kwargs)
    if isinstance(result, StreamingQuery):
        await_all_terminated(result)
    elif result is not None and options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(_PREVIEW_ROWS, truncate=False)


def _get_keyword_parameters(job: Callable[..., Any]) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, option_type: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    option_type, *_ = get_args(option_type) or (option_type,)
    if is_dataclass(option_type):
        for field in fields(option_type):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
    elif option_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        required = default is inspect.Parameter.empty
        parser.add_argument(
            flag,
            type=_ARGUMENT_PARSERS.get(option_type, option_type),
            choices=list(option_type) if issubclass(option_type, Enum) else None,
            required=required,
            default=None if required else default,
            help=None if required or default is None else f"default: {default}",
        )


def _get_option_value(parameter: inspect.Parameter, options: argparse.Namespace) -> Any:
    option_type = parameter.annotation
    if is_dataclass(option_type):
        return option_type(
            **{
                field.name: getattr(options, field.name)
                for field in fields(option_type)
            }
        )
    return getattr(options, parameter.name)
