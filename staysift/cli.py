"""Command-line interface. Run with ``python -m staysift <command> ...`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from staysift.errors import InvalidSettingsError, StaysiftError
from staysift.frames import create_local_dataframe, rebalance_scan
from staysift.operators.columns import profile_table
from staysift.operators.drift import compute_column_drift
from staysift.operators.evaluation import pivot_confusion_matrix
from staysift.operators.psi import DEFAULT_BINS, Bins
from staysift.operators.scoring import verdicts
from staysift.plans import (
    evaluation,
    ingest,
    monitoring,
    scoring,
    splits,
    staged,
    training,
)
from staysift.plans.ingest import RawTable
from staysift.queries.catalog import all_queries
from staysift.session import build_session
from staysift.settings import SplitSettings, TrainSettings
from staysift.sources.deliveries import REVIEW_HEADER, small_file_settings
from staysift.sources.models import load_model
from staysift.sources.runs import RunLog
from staysift.sources.stored import StoredTable
from staysift.sources.warehouse import Warehouse, collect_sorted_words
from staysift.streaming.ingest import ingest_deliveries
from staysift.streaming.runner import await_queries
from staysift.streaming.scoring import score_stream

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50

_ARGUMENTS = {
    "input": {"help": "a Parquet table, a stored table, or CSV files, also compressed"},
    "baseline": {"help": "the table to compare with"},
    "folder": {"help": "the folder to which CSV files are delivered"},
    "root": {"help": "the folder that holds the review tables"},
    "split": {"help": "a stored split"},
    "model": {"help": "a model location"},
    "run_log": {"help": "the location of the run log"},
    "output": {"help": "where to store the result"},
    "texts": {"nargs": "+", "help": "review texts"},
    "name": {"help": "the name of a ready-made query"},
    "--csv": {"action": "store_true", "help": "the input is a folder of CSV files"},
    "--header": {"nargs": "+", "help": "the header that CSV files must have"},
    "--quarantine": {"help": "list broken CSV files here instead of failing"},
    "--id-column": {"help": "a column of unique ids"},
    "--model-name": {"help": "which model, if the location holds several"},
    "--deceptive-class": {
        "help": "the class that means deceptive, if its name does not tell"
    },
    "--stop-words": {
        "help": "a table with a column 'word' (default: Spark's English list)"
    },
    "--settings": {
        "help": "a JSON or YAML file of settings, optionally under the key 'train'"
    },
    "--test-size": {"type": float, "help": "the share of rows to hold out"},
    "--random-state": {"type": int, "help": "the seed of the split"},
    "--run-name": {"default": "run", "help": "the name to record the run under"},
    "--columns": {"nargs": "+", "required": True, "help": "the columns to check"},
    "--time-column": {
        "help": "the column that places a row in a period (default: one sample)"
    },
    "--period": {"default": "week", "help": "day, week, month, quarter or year"},
    "--bins": {
        "nargs": "+",
        "default": [],
        "help": "such as 20, or by column: price=0,50,100",
    },
    "--interval": {
        "help": "keep running, such as every '1 minute' (default: stop when caught up)"
    },
    "--store": {"help": "store the whole result here"},
}

_SOURCE_ARGS = ("input", "--csv", "--header", "--quarantine", "--id-column")
_SPLIT_ARGS = ("--settings", "--test-size", "--random-state")
_MODEL_ARGS = ("model", "--model-name")
_PERIOD_ARGS = ("--time-column", "--period")

Command = Callable[[SparkSession, Namespace], DataFrame | list[DataFrame] | str]

_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _commands[name] = handler, arguments
        return handler

    return register


@_register_command("load", "folder", "output", "--header")
def _load(spark: SparkSession, args: Namespace) -> str:
    """Load delivered CSV files into a table, quarantining malformed files."""
    n_rows = ingest.load_deliveries(
        spark, args.folder, args.output, args.header or REVIEW_HEADER
    )
    return f"Loaded {n_rows} rows"


@_register_command("load-export", "input", "output", "--header")
def _load_export(spark: SparkSession, args: Namespace) -> str:
    """Atomically load a plain or compressed bulk CSV export."""
    n_rows = ingest.load_exports(
        spark, args.input, args.output, args.header or REVIEW_HEADER
    )
    return f"Loaded {n_rows} rows"


@_register_command("profile", *_SOURCE_ARGS)
def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show which columns of a table look like the text and the label."""
    return profile_table(_build_raw_table(args).read(spark)).orderBy("column_index")


@_register_command("preprocess", *_SOURCE_ARGS, "output", *_SPLIT_ARGS)
def _preprocess(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply strict cleaning to a table and save its train and test splits."""
    split_df = splits.preprocess(
        spark, _build_raw_table(args), args.output, _resolve_settings(args)[0]
    )
    return split_df.groupBy("split", "label").count().orderBy("split", "label")


@_register_command("train", *_SOURCE_ARGS, "model", "--stop-words", *_SPLIT_ARGS)
def _train(spark: SparkSession, args: Namespace) -> str:
    """Fit a model on the training split of a raw table."""
    stop_words = _load_stop_words(spark, args)
    training.train_baseline(
        spark, _build_raw_table(args), args.model, stop_words, *_resolve_settings(args)
    )
    return f"Stored the model at {args.model}"


@_register_command(
    "train-recorded",
    "split",
    "model",
    "run_log",
    "--stop-words",
    "--settings",
    "--run-name",
)
def _train_and_log_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a model on a stored split and record the run."""
    run_log = RunLog(spark, args.run_log)
    train_args = (
        _load_stop_words(spark, args),
        _resolve_settings(args)[1],
        args.run_name,
    )
    training.train_recorded(spark, args.split, args.model, run_log, *train_args)
    return run_log.read().orderBy("recorded_at", ascending=False)


@_register_command("evaluate", *_SOURCE_ARGS, *_MODEL_ARGS, "output", *_SPLIT_ARGS)
def _evaluate(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Evaluate a saved model on the test split of a raw table."""
    source = _build_raw_table(args)
    split_settings = _resolve_settings(args)[0]
    evaluation.evaluate_raw(
        spark, source, args.model, args.output, args.model_name, split_settings
    )
    return _read_evaluation(spark, args.output)


@_register_command("evaluate-split", "split", *_MODEL_ARGS, "output")
def _evaluate_split(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Evaluate a saved model on a stored test split."""
    evaluation.evaluate_split(
        spark, args.split, args.model, args.output, args.model_name
    )
    return _read_evaluation(spark, args.output)


@_register_command(
    "run", *_SOURCE_ARGS, "output", "--stop-words", *_SPLIT_ARGS, "--run-name"
)
def _run(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Preprocess, train and evaluate, skipping the stages that are up to date."""
    source = _build_raw_table(args)
    stop_words = _load_stop_words(spark, args)
    staged.run_stages(
        spark, source, args.output, stop_words, *_resolve_settings(args), args.run_name
    )
    return _read_evaluation(spark, f"{args.output}/{staged.EVALUATION}")


@_register_command("score", *_SOURCE_ARGS, *_MODEL_ARGS, "output", "--deceptive-class")
def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score every row of a table with a 'text' column and save the verdicts."""
    reviews_df = rebalance_scan(_build_raw_table(args).read(spark))
    id_column = args.id_column or "submission_id"
    scoring_args = args.model_name, id_column, args.deceptive_class
    return scoring.score_table(reviews_df, args.model, args.output, *scoring_args)


@_register_command("score-load", "input", *_MODEL_ARGS, "output", "--deceptive-class")
def _score_load(spark: SparkSession, args: Namespace) -> str:
    """Score a batch of submissions and merge it into the table of current verdicts per post."""
    model = load_model(spark, args.model, args.model_name, args.deceptive_class)
    scoring.VerdictTable(spark, args.output).apply(
        RawTable(args.input).read(spark), model
    )
    return f"Updated {args.output}"


@_register_command("check", *_MODEL_ARGS, "texts", "--deceptive-class")
def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score texts passed on the command line and show the verdicts."""
    texts_df = create_local_dataframe(
        spark, enumerate(args.texts, 1), "review int, text string"
    )
    model = load_model(spark, args.model, args.model_name, args.deceptive_class)
    return verdicts(texts_df, model, "review").orderBy("review")


@_register_command(
    "drift", "baseline", "input", "output", "--columns", *_PERIOD_ARGS, "--bins"
)
def _drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check columns for drift, between two samples or per period, and save the report."""
    baseline_df, current_df = (
        RawTable(path).read(spark) for path in (args.baseline, args.input)
    )
    if args.time_column is None:
        table = StoredTable(spark, args.output)
        table.replace(
            compute_column_drift(
                baseline_df, current_df, args.columns, bins=_parse_bins(args)
            )
        )
        return table.read().orderBy("psi", ascending=False)
    report_df = monitoring.check_drift(
        baseline_df,
        current_df,
        args.columns,
        args.time_column,
        args.output,
        args.period,
        _parse_bins(args),
    )
    return report_df.orderBy(f"{args.period}_start", "psi", ascending=False)


@_register_command("stream-files", "folder", "output", "--header", "--interval")
def _stream_files(spark: SparkSession, args: Namespace) -> str:
    """Append the records of newly delivered CSV files to the corpus."""
    header = args.header or REVIEW_HEADER
    with small_file_settings(spark):
        await_queries(
            ingest_deliveries(spark, args.folder, args.output, header, args.interval)
        )
    return f"Caught up with {args.folder}"


@_register_command("stream-scores", "root", *_MODEL_ARGS, "output", "--interval")
def _stream_scores(spark: SparkSession, args: Namespace) -> str:
    """Score the feed's submissions as they arrive."""
    feed_df = Warehouse(spark, args.root).text_stream("review_feed")
    await_queries(
        score_stream(feed_df, args.model, args.output, args.model_name, args.interval)
    )
    return f"Caught up with the feed in {args.root}"


@_register_command("query", "name", "root", "--store")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on the review tables."""
    queries = all_queries()
    if args.name not in queries:
        raise InvalidSettingsError(
            f"no query '{args.name}'; there are {', '.join(sorted(queries))}"
        )
    result_df = queries[args.name](spark, args.root)
    if not args.store:
        return result_df
    table = StoredTable(spark, args.store)
    table.replace(result_df)
    return table.read()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="staysift", description="Screen reviews for deception."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig()
    logging.getLogger("staysift").setLevel(logging.INFO)
    try:
        result = args.run(build_session(), args)
    except StaysiftError as error:
        print(f"staysift: {error}", file=sys.stderr)
        return 1
    if isinstance(result, str):
        print(result)
    else:
        for df in result if isinstance(result, list) else [result]:
            df.show(MAX_DISPLAY_ROWS, truncate=60)
    return 0


def _read_evaluation(spark: SparkSession, output_path: str) -> list[DataFrame]:
    report, matrix = evaluation.get_evaluation_tables(spark, output_path)
    return [
        report.read().orderBy("scope", "label"),
        pivot_confusion_matrix(matrix.read()),
    ]


def _build_raw_table(args: Namespace) -> RawTable:
    header = tuple(args.header) if args.header else None
    return RawTable(args.input, args.id_column, args.csv, header, args.quarantine)


def _load_stop_words(spark: SparkSession, args: Namespace) -> Sequence[str]:
    if args.stop_words:
        log.info("using the stop words in %s", args.stop_words)
        return collect_sorted_words(RawTable(args.stop_words).read(spark))
    log.info("using Spark's English stop words; --stop-words names another list")
    return StopWordsRemover.loadDefaultStopWords("english")


def _parse_bins(args: Namespace) -> Bins | dict[str, Bins]:
    """Parse each ``--bins`` value as a bin count or comma-separated edges.

    A ``column=`` prefix applies the value to one column; otherwise it is the default for all.
    """
    bins_by_column: dict[str, Bins] = {}
    for spec in args.bins:
        column, _, value = spec.rpartition("=")
        if column and column not in args.columns:
            raise InvalidSettingsError(
                f"--bins names '{column}', which is not among --columns"
            )
        try:
            bins_by_column[column] = (
                list(map(float, value.split(","))) if "," in value else int(value)
            )
        except ValueError as error:
            raise InvalidSettingsError(
                f"--bins takes a count or edges, not '{spec}'"
            ) from error
    default_bins = bins_by_column.pop("", DEFAULT_BINS)
    return (
        dict.fromkeys(args.columns, default_bins) | bins_by_column
        if bins_by_column
        else default_bins
    )


def _resolve_settings(args: Namespace) -> tuple[SplitSettings, TrainSettings]:
    """Resolve settings in order of precedence: CLI options, settings file, defaults."""
    values = _read_settings(Path(args.settings)) if args.settings else {}
    values |= {name: value for name, value in vars(args).items() if value is not None}
    return SplitSettings.of(values), TrainSettings.of(values)


def _read_settings(path: Path) -> dict:
    if path.suffix == ".json":
        config = json.loads(path.read_text())
    else:
        try:
            import yaml
        except ImportError as error:
            raise InvalidSettingsError(
                "reading YAML needs PyYAML; use a .json file instead"
            ) from error
        config = yaml.safe_load(path.read_text())
    return config.get("train", config)
