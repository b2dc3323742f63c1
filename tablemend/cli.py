"""Command-line interface with one subcommand per job. Each publishes its outputs and previews its main result."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tablemend.jobs import (
    cleaning,
    comparison,
    completion,
    explanation,
    profiling,
    training,
)
from tablemend.jobs.spec import TableSpec
from tablemend.models.classifier import Classifier
from tablemend.models.families import FAMILIES
from tablemend.models.search import DEFAULT_TRIALS
from tablemend.models.trainer import TUNING_METHODS
from tablemend.models.tree_table import load_tree_table
from tablemend.operators.drift import ALPHA
from tablemend.session import build_session
from tablemend.sources.files import FORMATS, publish_table, read_table

_MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(args.log_file)] if args.log_file else []),
    ]
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", handlers=handlers
    )
    logging.getLogger("tablemend").setLevel(logging.INFO)
    args.run(build_session(args.master), args).show(_MAX_DISPLAY_ROWS)


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write all profiling reports for a raw table."""
    return profiling.profile_table(
        spark, args.data, _load_spec(spark, args), args.output
    )


def _clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate rows, fix invalid negative values, drop noise columns and impute missing values."""
    return publish_table(
        _build_cleaning(spark, args).rows, f"{args.output}/cleaned.{args.format}"
    )


def _prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean and scale a table, and write its labelled and unlabelled splits."""
    cleaning.prepare_halves(_build_cleaning(spark, args), args.output)
    return read_table(spark, f"{args.output}/labelled.csv")


def _compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Test each feature for distribution drift between two tables."""
    spec = _load_spec(spark, args)
    return comparison.compare_tables(
        spark, args.data, args.other, spec, args.output, args.alpha
    )


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and tune classifiers on a labelled file, and save the best model."""
    return training.train_from_file(
        spark,
        args.data,
        args.target,
        args.family,
        args.tuning,
        args.trials,
        model_path=args.model_path or f"{args.output}/best_model",
        params_path=args.params_path or f"{args.output}/best_params",
        results_path=args.results_path or f"{args.output}/results.csv",
        features=args.feature,
        **dict(args.read),
    )


def _complete(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean a table and predict its missing labels, using newly trained models or a saved model."""
    spec = _load_spec(spark, args)
    if args.model:
        return completion.complete_with_model(
            spec.read(spark, args.data), spec, _load_model(spark, args), args.output
        )
    return completion.complete_missing_labels(
        spark, args.data, spec, args.output, args.family, args.trials
    )


def _predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score every row with a saved model, adding the predicted class and its probability."""
    df = _read_input(spark, args)
    scored_df = completion.with_predictions(
        df, _load_model(spark, args), _load_preprocessor(spark, args)
    )
    return publish_table(scored_df, f"{args.output}/predictions.{args.format}")


def _explain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute feature attributions for a saved model's scores on a table."""
    df = _read_input(spark, args).transform(_load_preprocessor(spark, args))
    return explanation.explain_model(
        _load_model(spark, args), df, args.output, args.method
    )


def _load_spec(spark: SparkSession, args: Namespace) -> TableSpec:
    spec = TableSpec.load(spark, args.spec)
    return replace(spec, reading={**spec.reading, **dict(args.read)})


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, args.data, **{"row_id": True, **dict(args.read)})


def _build_cleaning(spark: SparkSession, args: Namespace) -> cleaning.Cleaning:
    spec = _load_spec(spark, args)
    return cleaning.Cleaning(spec.read(spark, args.data), spec)


def _load_model(spark: SparkSession, args: Namespace) -> Classifier:
    if args.model.endswith(".parquet"):
        return load_tree_table(read_table(spark, args.model))
    return Classifier.load(spark, args.model)


def _load_preprocessor(spark: SparkSession, args: Namespace) -> completion.Prepare:
    return (
        cleaning.Preparation.load(spark, args.preparation).apply
        if args.preparation
        else lambda df: df
    )


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tablemend", description="Clean, profile and label large tables with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    shared_options = {
        "--read": {
            "type": _parse_setting,
            "action": "append",
            "default": [],
            "metavar": "NAME=VALUE",
            "help": "how to read the data, such as row_id=0, sep=';' or multiLine=true; repeatable",
        },
        "--spec": {
            "required": True,
            "help": "a JSON file that describes the table's columns and their cleaning",
        },
        "--format": {
            "choices": FORMATS,
            "default": "parquet",
            "help": "the format of the table that is written",
        },
        "--family": {
            "choices": FAMILIES,
            "action": "append",
            "help": "a family to train; repeatable, by default all",
        },
        "--trials": {
            "type": int,
            "default": DEFAULT_TRIALS,
            "help": "trials per family of an adaptive search",
        },
        "--model": {
            "required": True,
            "help": "a saved model, or a Parquet table of boosted trees",
        },
        "--preparation": {
            "help": "the saved preparation of the rows, for a model that 'complete' trained"
        },
    }

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], DataFrame], *flags: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "data", help="a CSV, JSON or Parquet file, or a folder of them"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder that gets the outputs"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names one"
        )
        subparser.add_argument("--log-file", help="a local file to append the log to")
        for flag in ("--read", *flags):
            subparser.add_argument(flag, **shared_options[flag])
        return subparser

    add_command("profile", _profile, "--spec")
    add_command("clean", _clean, "--spec", "--format")
    add_command("prepare", _prepare, "--spec")
    compare = add_command("compare", _compare, "--spec")
    compare.add_argument("other", help="the table to compare it with")
    compare.add_argument(
        "--alpha", type=float, default=ALPHA, help="the level of significance"
    )
    train = add_command("train", _train, "--family", "--trials")
    train.add_argument(
        "--target", required=True, help="the column that holds the label"
    )
    train.add_argument(
        "--feature",
        action="append",
        help="a column to learn from; repeatable, by default all others",
    )
    train.add_argument(
        "--tuning",
        choices=TUNING_METHODS,
        default="grid",
        help="how parameters are chosen",
    )
    train.add_argument(
        "--model-path", help="where the best model goes, if not into the output folder"
    )
    train.add_argument("--params-path", help="likewise for each family's parameters")
    train.add_argument(
        "--results-path", help="likewise for the log of scores, to which each run adds"
    )
    complete = add_command("complete", _complete, "--spec", "--family", "--trials")
    complete.add_argument(
        "--model",
        help="use this model, which reads cleaned, unscaled values, instead of training",
    )
    add_command("predict", _predict, "--model", "--preparation", "--format")
    explain = add_command("explain", _explain, "--model", "--preparation")
    explain.add_argument(
        "--method",
        choices=explanation.METHODS,
        help="by default the best that the model allows",
    )
    return parser
