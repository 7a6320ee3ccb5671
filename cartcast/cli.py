"""Command-line interface: ``python -m cartcast <command> ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs.calibration import calibrate_scores
from cartcast.jobs.exports import (
    export_f1_baskets,
    export_streaks,
    export_threshold_baskets,
)
from cartcast.jobs.feature_refresh import refresh_features
from cartcast.jobs.features import build_feature_store, load_csv_shop
from cartcast.jobs.store_changes import get_latest_changes
from cartcast.jobs.submission import run_submission, submit_from_store
from cartcast.jobs.training import explain_stored_scores, run_scoring, run_training
from cartcast.jobs.trials import search_settings
from cartcast.models.recipes import Recipe
from cartcast.operators.baskets import BASKET_THRESHOLD
from cartcast.operators.history import RECENT_WINDOW
from cartcast.operators.predictions import PROBABILITY_FLOOR, SCORE_COLUMNS
from cartcast.plans.catalog import all_queries
from cartcast.session import build_session
from cartcast.sources.csv_tables import Inputs, csv_paths
from cartcast.sources.feature_store import FeatureStore
from cartcast.sources.folders import read_text
from cartcast.sources.schemas import TABLE_SCHEMAS
from cartcast.streaming.runner import AVAILABLE_NOW, FILES_PER_BATCH, MicroBatchConfig


def _parse_table_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in TABLE_SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH for one of {', '.join(TABLE_SCHEMAS)}"
        )
    return name, path


_ARGUMENTS = {
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "inputs": {"help": "the folder of the input tables"},
    "scores": {"help": "a Parquet table of order_id, product_id and scores"},
    "output_folder": {"help": "the folder that the job keeps its results in"},
    "store_folder": {
        "help": "the folder of a job that built or refreshed the features"
    },
    "deliveries": {
        "help": "a Parquet table of delivered files, laid out like csv_files"
    },
    "--table": {
        "type": _parse_table_path,
        "action": "append",
        "metavar": "NAME=PATH",
        "help": "read this table from elsewhere than <inputs>/NAME.csv",
    },
    "--recipe": {
        "help": "a JSON file of features and booster settings, or a job's recipe folder"
    },
    "--rounds": {"type": int, "help": "trees per booster, instead of the recipe's"},
    "--patience": {
        "type": int,
        "help": "stop after so many trees without a better held-out loss",
    },
    "--rebuild": {
        "action": "store_true",
        "help": "start anew even if features are stored",
    },
    "--check-inputs": {
        "action": "store_true",
        "help": "rebuild if the input files have changed",
    },
    "--refit": {
        "action": "store_true",
        "help": "fit the boosters even if they are stored",
    },
    "--models": {"help": "another job's folder to take the boosters from"},
    "--window": {
        "type": int,
        "default": RECENT_WINDOW,
        "help": "recent orders per user",
    },
    "--floor": {
        "type": float,
        "default": PROBABILITY_FLOOR,
        "help": "ignore chances up to this",
    },
    "--threshold": {
        "type": float,
        "default": BASKET_THRESHOLD,
        "help": "predict above this",
    },
    "--columns": {
        "nargs": "+",
        "default": SCORE_COLUMNS,
        "help": "the score columns to blend",
    },
    "--store": {
        "help": "where a load, refresh, fit or stream keeps its tables between runs"
    },
    "--files-per-batch": {
        "type": int,
        "help": f"a stream's largest batch, else {FILES_PER_BATCH}",
    },
    "--every": {
        "help": "keep a stream running, with a batch this often, such as '1 minute'"
    },
    "--save": {"help": "a new Parquet folder for the result, which is otherwise shown"},
}


def _run_hyperparameter_search(
    spark: SparkSession, output_folder: str, recipe: Recipe
) -> None:
    """Evaluate each booster in a recipe on held-out users and keep the best."""
    candidates = list(recipe.boosters.values())
    search_settings(
        spark, output_folder, candidates, recipe.features, recipe.keep_missing
    )


def _run_feature_refresh(
    spark: SparkSession, inputs: Inputs, output_folder: str, deliveries: str, **reuse
) -> None:
    """Refresh a feature store built from CSV tables with the delivered files."""
    build_feature_store(spark, inputs, output_folder, **reuse)
    refresh_features(
        load_csv_shop(spark, inputs), spark.read.parquet(deliveries), output_folder
    )


def _run_calibration(spark: SparkSession, scores: str, **options) -> None:
    """Apply the folder's saved calibration model to new scores."""
    calibrate_scores(spark.read.parquet(scores), **options)


def _write_f1_baskets(spark: SparkSession, scores: str, **options) -> None:
    """Write the basket that maximizes expected F1 for each order."""
    export_f1_baskets(spark.read.parquet(scores), **options)


def _write_threshold_baskets(spark: SparkSession, scores: str, **options) -> None:
    """Write each order's products above a fixed probability threshold."""
    export_threshold_baskets(spark.read.parquet(scores), **options)


def _write_or_show(df: DataFrame, save: str | None) -> None:
    if save:
        df.write.parquet(save)
    else:
        df.show(truncate=60)


def _explain_predictions(spark: SparkSession, save: str | None, **options) -> None:
    """Show feature contributions to the saved boosters' scores for the test candidates."""
    _write_or_show(explain_stored_scores(spark, **options), save)


def _show_changes(spark: SparkSession, store_folder: str, save: str | None) -> None:
    """Show the target orders changed by the latest feature refresh or rebuild."""
    _write_or_show(get_latest_changes(FeatureStore(spark, store_folder)), save)


def _run_query(
    spark: SparkSession, name: str, inputs: str, save: str | None, **options
) -> None:
    """Run a predefined query over Parquet tables."""
    query = all_queries()[name]
    max_files = options.pop("files_per_batch")
    interval = options.pop("every")
    if max_files or interval:
        trigger = {"processingTime": interval} if interval else AVAILABLE_NOW
        options["pace"] = MicroBatchConfig(max_files or FILES_PER_BATCH, trigger)
    query_kwargs = {option: value for option, value in options.items() if value}
    for option in sorted(
        query_kwargs.keys() - inspect.signature(query).parameters.keys()
    ):
        flag = "--files-per-batch or --every" if option == "pace" else f"--{option}"
        raise SystemExit(f"{name} takes no {flag}")
    _write_or_show(query(spark, inputs, **query_kwargs), save)


_CSV_INPUT_ARGS = ["inputs", "output_folder", "--table"]
_TRAINING_ARGS = ["--recipe", "--rounds"]
_REUSE_ARGS = ["--rebuild", "--check-inputs"]

# Maps each subcommand to its job and the CLI arguments passed to it as keyword arguments.
_COMMANDS: dict[str, tuple[Callable[..., object], list[str]]] = {
    "submit": (
        run_submission,
        [*_CSV_INPUT_ARGS, *_TRAINING_ARGS, "--patience", *_REUSE_ARGS],
    ),
    "submit-stored": (
        submit_from_store,
        ["store_folder", "output_folder", *_TRAINING_ARGS, "--patience", "--refit"],
    ),
    "features": (build_feature_store, [*_CSV_INPUT_ARGS, *_REUSE_ARGS]),
    "refresh": (_run_feature_refresh, [*_CSV_INPUT_ARGS, "deliveries", *_REUSE_ARGS]),
    "changes": (_show_changes, ["store_folder", "--save"]),
    "search": (_run_hyperparameter_search, ["output_folder", *_TRAINING_ARGS]),
    "train": (run_training, ["output_folder", *_TRAINING_ARGS, "--refit"]),
    "score": (run_scoring, ["output_folder", "--models"]),
    "explain": (_explain_predictions, ["output_folder", "--models", "--save"]),
    "correct": (_run_calibration, ["scores", "output_folder", "--columns"]),
    "streaks": (export_streaks, [*_CSV_INPUT_ARGS, "--window"]),
    "f1-baskets": (
        _write_f1_baskets,
        ["scores", "output_folder", "--floor", "--columns"],
    ),
    "threshold-baskets": (
        _write_threshold_baskets,
        ["scores", "output_folder", "--threshold", "--columns"],
    ),
    "query": (
        _run_query,
        [
            "name",
            "inputs",
            "--store",
            "--rounds",
            "--files-per-batch",
            "--every",
            "--save",
        ],
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cartcast", description="Predict what shoppers buy again."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in _COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _load_recipe(spark: SparkSession, path: str | None, rounds: int | None) -> Recipe:
    recipe = Recipe.from_json(read_text(spark, path)) if path else Recipe()
    return recipe.with_rounds(rounds) if rounds else recipe


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command, logging to stderr."""
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cartcast").setLevel(logging.INFO)
    spark, job = build_session(), arguments.pop("job")
    if table_overrides := arguments.pop("table", None):
        arguments["inputs"] = csv_paths(arguments["inputs"]) | dict(table_overrides)
    if "recipe" in arguments:
        arguments["recipe"] = _load_recipe(
            spark, arguments["recipe"], arguments.pop("rounds")
        )
    job(spark, **arguments)
