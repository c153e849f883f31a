"""Command-line interface: `python -m hearthmap` or `spark-submit hearthmap/__main__.py`."""

import argparse
import inspect
import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hearthmap.budget import model_budget
from hearthmap.errors import InputError, SettingsError, require_one_of
from hearthmap.operators.encoding import FeatureSpec
from hearthmap.operators.experiments import trainer_for
from hearthmap.operators.search import MapSearch, SearchSpace
from hearthmap.plans import (
    distances,
    features,
    kmeans,
    maps,
    quality,
    refresh,
    runs,
    scores,
    segmentation,
    segments,
)
from hearthmap.session import Job, tune
from hearthmap.sources.schemas import HOUSEHOLD_ID
from hearthmap.sources.tables import read_source, replace_table
from hearthmap.streaming import attributes as attribute_streams
from hearthmap.streaming import segments as segment_streams
from hearthmap.streaming import training as training_streams
from hearthmap.streaming.feed import Pace

_JOB_MODULES = (
    *(
        features,
        quality,
        refresh,
        distances,
        kmeans,
        maps,
        scores,
        segments,
        segmentation,
        runs,
    ),
    *(segment_streams, training_streams, attribute_streams),
)


def get_jobs() -> dict[str, Job]:
    """Return all available jobs, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if hasattr(member, "is_job")
    }


@contextmanager
def _log_progress() -> Iterator[None]:
    """Enable INFO logging for the library and restore the previous level on exit."""
    logger = logging.getLogger("hearthmap")
    previous_level = logger.level
    logger.setLevel(logging.INFO)
    try:
        yield
    finally:
        logger.setLevel(previous_level)


@_log_progress()
def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with a short error message on invalid input or settings."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command is None:
        for name, job in get_jobs().items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    spark = SparkSession.builder.appName("hearthmap").getOrCreate()
    tune(spark)
    try:
        with model_budget(arguments.max_weights, arguments.max_nodes):
            result_df = arguments.command(spark, arguments)
        if arguments.save:
            result_df = replace_table(result_df, arguments.save)
        result_df.show(arguments.show, truncate=40)
    except (InputError, SettingsError, AnalysisException) as error:
        parser.exit(1, f"error: {error}\n")


def _run_job_command(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = get_jobs()[arguments.job]
    options = dict(arguments.set)
    accepted_params = list(inspect.signature(job).parameters)[2:]
    if arguments.output:
        options["output_dir"] = arguments.output
    if "pace" in accepted_params:
        options["pace"] = Pace(arguments.max_files, arguments.poll)
    if unknown_params := sorted(options.keys() - set(accepted_params)):
        raise SettingsError(
            f"{arguments.job} takes {accepted_params}, not {unknown_params}"
        )
    return job(spark, arguments.data, **options)


def _train(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return runs.run_training(
        spark,
        arguments.source,
        arguments.model,
        dict(arguments.set),
        arguments.output,
        arguments.id,
        arguments.experiment,
        arguments.run_id,
        arguments.database,
    )


def _run_search_command(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    ranges = dict(arguments.set)
    for name, options in ranges.items():
        require_one_of("search range", name, vars(SearchSpace()))
        if not (isinstance(options, list) and options):
            raise SettingsError(
                f"{name} takes a JSON list: [low, high], or the choices"
            )
    search_space = SearchSpace(
        **{name: tuple(options) for name, options in ranges.items()}
    )
    search = MapSearch(
        search_space, arguments.trials, arguments.concurrency, arguments.guided
    )
    run_args = arguments.output, arguments.id, arguments.experiment, arguments.database
    return runs.run_parameter_search(spark, arguments.source, search, *run_args)


def _run_segment_command(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    spec = FeatureSpec(**json.loads(Path(arguments.spec).read_text(encoding="utf-8")))
    trainer = trainer_for(arguments.model, dict(arguments.set))
    source_df = read_source(spark, arguments.source)
    result = segmentation.segment_and_store(source_df, spec, trainer, arguments.output)
    return result.segments.groupBy("run_id", "cluster_id").count().orderBy("cluster_id")


def _run_assign_command(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    return segmentation.assign_new_rows(
        read_source(spark, arguments.source), arguments.stored
    )


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--set", nargs="+", type=_parse_setting, default=[], metavar="NAME=VALUE"
    )
    common_parser.add_argument(
        "--save", metavar="TARGET", help="table name or path for the result"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    common_parser.add_argument(
        "--max-weights", type=int, help="most weights that a model may have"
    )
    common_parser.add_argument(
        "--max-nodes", type=int, help="most nodes that a map may have"
    )

    source_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    source_parser.add_argument(
        "--source", required=True, help="table name, Parquet path or SQL text"
    )

    model_parser = argparse.ArgumentParser(add_help=False, parents=[source_parser])
    model_parser.add_argument("model", choices=["kmeans", "som"])
    model_parser.add_argument(
        "--output", required=True, help="folder for the stored tables"
    )

    tracking_parser = argparse.ArgumentParser(add_help=False)
    tracking_parser.add_argument(
        "--id", default=HOUSEHOLD_ID, help="the one column that is no feature"
    )
    tracking_parser.add_argument(
        "--database", help="catalog database for the run tables"
    )

    parser = argparse.ArgumentParser(
        prog="hearthmap", description="Segmentation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=None)

    run = subparsers.add_parser(
        "run", parents=[common_parser], help="run a job on the household tables"
    )
    run.add_argument("job", choices=get_jobs(), metavar="job")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--output", help="folder for the job's stored tables and checkpoint"
    )
    run.add_argument(
        "--max-files", type=int, default=Pace.max_files, help="files per micro-batch"
    )
    run.add_argument(
        "--poll", metavar="INTERVAL", help='keep a stream running, e.g. "1 minute"'
    )
    run.set_defaults(command=_run_job_command)

    train = subparsers.add_parser(
        "train", parents=[model_parser, tracking_parser], help="record one run"
    )
    train.add_argument("--experiment")
    train.add_argument("--run-id")
    train.set_defaults(command=_train)

    search = subparsers.add_parser(
        "search", parents=[source_parser, tracking_parser], help="search map settings"
    )
    search.add_argument("--output", required=True, help="folder for the stored tables")
    search.add_argument("--experiment", default="som_search")
    search.add_argument("--trials", type=int, default=MapSearch.n_trials)
    search.add_argument("--concurrency", type=int, default=MapSearch.concurrency)
    search.add_argument(
        "--guided", action="store_true", help="propose from the scores so far"
    )
    search.set_defaults(command=_run_search_command)

    segment = subparsers.add_parser(
        "segment", parents=[model_parser], help="segment any raw table"
    )
    segment.add_argument(
        "--spec", required=True, help="JSON file with the column roles"
    )
    segment.set_defaults(command=_run_segment_command)

    assign = subparsers.add_parser(
        "assign", parents=[source_parser], help="segment new raw rows"
    )
    assign.add_argument(
        "--stored", required=True, help="the --output of a segment command"
    )
    assign.set_defaults(command=_run_assign_command)
    return parser
