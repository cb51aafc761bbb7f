"""Command-line interface: run a job or a named query and show the first rows of its result."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskspark.jobs.application_model import train_application_model
from riskspark.jobs.encode import encode_table
from riskspark.jobs.ingest import ingest_exports
from riskspark.jobs.prepare import DEFAULT_N_CLUSTERS, prepare_from_exports
from riskspark.jobs.profile import profile_any_csv, profile_exports
from riskspark.jobs.score import score_customers, score_requests
from riskspark.jobs.train import Training, train_credit_model
from riskspark.operators.classifiers import FAMILIES, SEED, FitLimits
from riskspark.operators.features import DEFAULT_SNAPSHOT, FEATURES
from riskspark.operators.models import ModelNotFound, load_model
from riskspark.plans.catalogue import discover_queries
from riskspark.session import build_session
from riskspark.sources.outputs import write_table
from riskspark.sources.requests import FORMATS
from riskspark.streaming.requests import start_answering
from riskspark.streaming.sinks import StreamConfig


def _describe(
    spark: SparkSession, exports: str, output: str, multi_line: bool
) -> DataFrame:
    """Infer types and profile all columns of any CSV data with a header row."""
    return profile_any_csv(spark, exports, output, multi_line).orderBy("ordinal")


def _ingest(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Load CSV exports into a typed table and quarantine malformed lines."""
    return ingest_exports(spark, exports, output)


def _profile(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Write summary statistics and chart tables for CSV exports."""
    return profile_exports(spark, exports, output)


def _prepare(
    spark: SparkSession,
    exports: str,
    output: str,
    snapshot: datetime,
    clusters: int,
    seed: int,
) -> DataFrame:
    """Build customer features and a proxy risk label from CSV exports."""
    return prepare_from_exports(
        spark, exports, output, None, snapshot, clusters, seed
    ).rows


def _train(
    spark: SparkSession,
    exports: str,
    output: str,
    snapshot: datetime,
    clusters: int,
    families: list[str],
    seed: int,
    max_fit_rows: int,
) -> DataFrame:
    """Tune and compare models on CSV exports; save the best as the next version in OUTPUT/model."""
    config = _build_training_config(families, seed, max_fit_rows)
    return train_credit_model(spark, exports, output, None, snapshot, clusters, config)


def _train_on_outcomes(
    spark: SparkSession,
    table: str,
    applicants: str,
    label: str,
    output: str,
    features: list[str],
    snapshot: datetime,
    families: list[str],
    seed: int,
    max_fit_rows: int,
) -> DataFrame:
    """Tune and compare models on transactions and observed outcomes, using selected features."""
    inputs = spark.read.parquet(table), spark.read.parquet(applicants)
    config = _build_training_config(families, seed, max_fit_rows)
    return train_application_model(*inputs, label, features, output, snapshot, config)


def _build_training_config(
    families: list[str], seed: int, max_fit_rows: int
) -> Training:
    selected_families = [family for family in FAMILIES if family.name in families]
    return Training(selected_families, seed, FitLimits(max_fit_rows))


def _encode(
    spark: SparkSession, table: str, label: str, output: str, keep: list[str]
) -> DataFrame:
    """Apply weight-of-evidence encoding to the string columns of a labelled table."""
    return encode_table(spark.read.parquet(table), label, output, exclude=keep)


def _score(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    file_format: str,
    version: int | None,
) -> DataFrame:
    """Score a batch of stored requests."""
    return score_requests(spark, requests, model, output, file_format, version)


def _score_customers(
    spark: SparkSession, table: str, model: str, output: str, version: int | None
) -> DataFrame:
    """Score every customer in a transaction table."""
    return score_customers(spark.read.parquet(table), model, output, version)


def _score_stream(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    file_format: str,
    version: int | None,
    catch_up: bool,
) -> None:
    """Score requests as their files arrive in a directory."""
    config = StreamConfig(spark, requests, output, catch_up)
    start_answering(
        config, load_model(spark, model, version), file_format
    ).awaitTermination()


def _query(
    spark: SparkSession, name: str, data_dir: str, save_in: str | None
) -> DataFrame:
    """Run a named query on a data directory."""
    result = discover_queries()[name](spark, data_dir)
    return write_table(result, save_in, name) if save_in else result


COMMANDS: dict[str, Callable[..., DataFrame | None]] = {
    "describe": _describe,
    "ingest": _ingest,
    "profile": _profile,
    "prepare": _prepare,
    "train": _train,
    "train-on-outcomes": _train_on_outcomes,
    "encode": _encode,
    "score": _score,
    "score-customers": _score_customers,
    "score-stream": _score_stream,
    "query": _query,
}

_FAMILY_NAMES = [family.name for family in FAMILIES]

# Each command accepts the arguments and options that match its handler's parameter names.
ARGUMENTS = {
    "exports": {"help": "a CSV file or a folder of them"},
    "requests": {"help": "a file or folder of scoring requests"},
    "table": {"help": "a Parquet table"},
    "applicants": {"help": "a Parquet table with a row per customer_id"},
    "label": {"help": "the column that is 1 for bad and 0 for good"},
    "model": {
        "help": "a trained model or a store of them, or a Parquet table of scorecards"
    },
    "output": {"help": "the folder to write results into"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "data_dir": {"help": "the folder that holds the input tables"},
}
OPTIONS = {
    "snapshot": {
        "type": datetime.fromisoformat,
        "default": DEFAULT_SNAPSHOT,
        "help": "the time that recency is measured to (default: %(default)s)",
    },
    "families": {"nargs": "+", "choices": _FAMILY_NAMES, "default": _FAMILY_NAMES},
    "features": {
        "nargs": "+",
        "default": FEATURES,
        "help": "features or applicant columns",
    },
    "clusters": {
        "type": int,
        "default": DEFAULT_N_CLUSTERS,
        "help": "the number behind the proxy label",
    },
    "seed": {"type": int, "default": SEED},
    "max_fit_rows": {
        "type": int,
        "default": FitLimits.max_rows,
        "help": "rows that one fit sees",
    },
    "version": {"type": int, "help": "the model version (default: the highest)"},
    "multi_line": {
        "action": "store_true",
        "help": "allow line breaks in quoted fields",
    },
    "keep": {
        "nargs": "+",
        "default": [],
        "help": "text columns to leave as they are, such as ids",
    },
    "file_format": {"choices": FORMATS, "default": "parquet"},
    "catch_up": {
        "action": "store_true",
        "help": "stop once the waiting files are done",
    },
    "save_in": {"help": "a folder to write the whole result into"},
}


def parse_command(
    argv: Sequence[str] | None = None,
) -> Callable[[SparkSession], DataFrame | None]:
    """Parse the arguments and return a callable that runs the command on a SparkSession."""
    parser = argparse.ArgumentParser(prog="riskspark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for parameter in inspect.signature(handler).parameters:
            if parameter in ARGUMENTS:
                subparser.add_argument(parameter, **ARGUMENTS[parameter])
            elif parameter in OPTIONS:
                subparser.add_argument(
                    "--" + parameter.replace("_", "-"), **OPTIONS[parameter]
                )
    args = vars(parser.parse_args(argv))
    handler = COMMANDS[args.pop("command")]
    return lambda spark: handler(spark, **args)


def main(argv: Sequence[str] | None = None) -> None:
    run_command = parse_command(argv)
    try:
        result = run_command(build_session())
    except (ModelNotFound, FileExistsError) as error:
        raise SystemExit(f"riskspark: {error}") from None
    if result is not None:
        result.show(truncate=80)
