"""Command-line interface to run the full pipeline, score with a saved random forest, or run a single job by name."""

import argparse
import inspect
import logging
import sys
from collections.abc import Container, Sequence
from dataclasses import fields
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from worthcast.config import MODEL_SETTINGS, Settings
from worthcast.errors import WorthcastError
from worthcast.plans.catalog import discover_jobs
from worthcast.plans.ingestion import ingest_csv_exports, ingest_workbooks
from worthcast.plans.inputs import read_output_lines
from worthcast.plans.runs import forecast_lines, run_on_lines
from worthcast.session import build_session
from worthcast.sources.tables import read_lines
from worthcast.storage.releases import list_superseded_folders
from worthcast.storage.sinks import publish_table

log = logging.getLogger("worthcast")

_LINE_SOURCES = {
    "parquet": lambda spark, path, settings: read_lines(
        spark, path, settings.date_format
    ),
    "xlsx": ingest_workbooks,
    "csv": ingest_csv_exports,
    "stored": lambda spark, path, _settings: read_output_lines(spark, path),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if ``spark`` is not provided."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        print(_describe_jobs(options.name))
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.execute(spark or build_session(), options)
    except (WorthcastError, AnalysisException) as error:
        print(f"worthcast: {error}", file=sys.stderr)
        return 1
    return 0


def _describe_jobs(name: str | None) -> str:
    if name:
        return inspect.getdoc(discover_jobs()[name])
    return "\n".join(
        f"{name:30}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in discover_jobs().items()
    )


def _run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    run_on_lines(_read_input_lines(spark, options), _build_settings(options)).show(
        options.show
    )


def _score_command(spark: SparkSession, options: argparse.Namespace) -> None:
    forecast_lines(
        _read_input_lines(spark, options), options.model_dir, _build_settings(options)
    ).show(options.show)


def _job_command(spark: SparkSession, options: argparse.Namespace) -> None:
    result_dir = f"{options.output_dir}/results/{options.name}"
    publish_table(
        discover_jobs()[options.name](spark, options.input, _build_settings(options)),
        result_dir,
    ).show(options.show)
    log.info("Stored the result in %s", result_dir)


def _superseded_command(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in list_superseded_folders(spark, options.folder):
        print(folder)


def _read_input_lines(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return _LINE_SOURCES[options.format](spark, options.input, _build_settings(options))


def _build_settings(options: argparse.Namespace) -> Settings:
    field_names = {setting.name for setting in fields(Settings)}
    return Settings(
        **{name: value for name, value in vars(options).items() if name in field_names}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="worthcast", description="Forecast customer value and tier customers."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    run_parser = subparsers.add_parser(
        "run",
        help="go from invoice lines to tiered customers, reports and a saved forest",
    )
    score_parser = subparsers.add_parser(
        "score", help="forecast every customer with a saved forest"
    )
    score_parser.add_argument(
        "--model-dir",
        required=True,
        help="folder of the forest, such as OUTPUT/clv_run",
    )
    for subparser in (run_parser, score_parser):
        subparser.add_argument(
            "--input",
            required=True,
            help="a Parquet table, a folder of files, or a job's output",
        )
        subparser.add_argument(
            "--format", choices=list(_LINE_SOURCES), default="parquet"
        )
    _add_settings(run_parser, {"date_format", "strict_tiers", *MODEL_SETTINGS})
    _add_settings(score_parser, {"date_format", "strict_tiers"})

    job_parser = subparsers.add_parser("job", help="run one job and store its result")
    job_parser.add_argument(
        "name",
        choices=list(discover_jobs()),
        metavar="NAME",
        help="one of the names that 'jobs' lists",
    )
    job_parser.add_argument("--input", required=True, help="the data folder")
    _add_settings(
        job_parser, {setting.name for setting in fields(Settings)} - {"output_dir"}
    )

    for subparser, handler in (
        (run_parser, _run_command),
        (score_parser, _score_command),
        (job_parser, _job_command),
    ):
        subparser.add_argument(
            "--output",
            dest="output_dir",
            required=True,
            help="folder for everything written",
        )
        subparser.add_argument(
            "--show", type=int, default=10, help="result rows to print"
        )
        subparser.set_defaults(execute=handler)

    list_parser = subparsers.add_parser("jobs", help="list the jobs, or describe one")
    list_parser.add_argument(
        "name", nargs="?", choices=list(discover_jobs()), metavar="NAME"
    )
    superseded_parser = subparsers.add_parser(
        "superseded", help="list the old releases of an output that may be deleted"
    )
    superseded_parser.add_argument(
        "folder", help="the folder of one output, such as OUTPUT/clv_run"
    )
    superseded_parser.set_defaults(execute=_superseded_command)
    return parser


def _add_settings(parser: argparse.ArgumentParser, names: Container[str]) -> None:
    group = parser.add_argument_group("settings")
    for setting in fields(Settings):
        if setting.name in names:
            arg_type = (get_args(setting.type) or [setting.type])[0]
            arg_kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if arg_type is bool
                else {"type": arg_type}
            )
            flag = "--" + setting.name.replace("_", "-")
            group.add_argument(
                flag,
                default=setting.default,
                help=setting.metadata["help"],
                **arg_kwargs,
            )
