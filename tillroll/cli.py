"""Run the invoice jobs on Spark. Every path may be local or a URI of the cluster's file system."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillroll.incremental.ledger import CleanLines, MonthlyMetrics
from tillroll.incremental.orders import Baskets, OrderHistory
from tillroll.jobs import prediction
from tillroll.jobs.business_report import write_business_report
from tillroll.jobs.cleaning import CLEAN_REJECTED_RECORDS, REJECTED_RECORDS, clean_files
from tillroll.jobs.dataset import write_model_dataset
from tillroll.jobs.end_to_end import run_end_to_end
from tillroll.jobs.intake import import_csv_tree
from tillroll.jobs.monitoring import write_drift_report
from tillroll.jobs.quality_report import write_quality_report
from tillroll.jobs.tuning import VALIDATION_START, tune_model
from tillroll.ml.model import DEFAULT_SETTINGS, ReturnModel, TreeSettings
from tillroll.operators.baskets import CHEAP_BELOW
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.deliveries import deduplicate_deliveries
from tillroll.operators.features import DEFAULT_CUTOFF
from tillroll.plans.catalogue import named_queries
from tillroll.runtime import files
from tillroll.runtime.session import build_session
from tillroll.schemas import CLEAN_LINE, DELIVERY, PREDICTION, RAW_LINE
from tillroll.sources import sinks
from tillroll.sources.lines import load_lines
from tillroll.streaming import tables as live
from tillroll.streaming.base import FILES_PER_BATCH, read_deliveries

INCREMENTAL_TABLES = {
    "lines": CleanLines,
    "baskets": Baskets,
    "history": OrderHistory,
    "months": MonthlyMetrics,
}
LIVE_TABLES = {
    "lines": live.StreamingCleanLines,
    "quality": live.StreamingQualityCounters,
    "weeks": live.StreamingWeeklySales,
    "baskets": live.StreamingBaskets,
    "rfm": live.StreamingCustomerRfm,
    "returns": live.StreamingReturnedSales,
    "scores": live.StreamingBasketScores,
}

_ARGUMENTS = {
    "raw": {"help": "raw lines: CSV files or a Parquet table"},
    "clean": {"help": "clean lines: CSV files or a Parquet table"},
    "deliveries": {"help": "Parquet files of delivered lines"},
    "model": {"help": "folder of a saved model"},
    "data": {"help": "folder with the Parquet tables"},
    "output": {"help": "folder for the results"},
    "--booked": {"help": "the raw booked lines that a new table starts from"},
    "--model": {
        "help": "folder of a saved model; the table 'scores' needs it and --booked"
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "default": DEFAULT_CUTOFF,
        "help": "first day of the test set",
    },
    "--validation-start": {
        "type": date.fromisoformat,
        "default": VALIDATION_START,
        "help": "first day of the period in which candidates are compared",
    },
    "--date-format": {
        "action": "append",
        "default": [],
        "dest": "date_formats",
        "metavar": "PATTERN",
        "help": "how dates are written, like 'd/M/yyyy H:mm'; given several, each file gets the one that fits best",
    },
    "--cheap-below": {
        "type": float,
        "default": CHEAP_BELOW,
        "help": "a line priced below this is cheap",
    },
    "--within-days": {
        "type": int,
        "help": "predict whether a sale is returned within this many days",
    },
    "--drop-anonymous": {
        "action": "store_true",
        "help": "leave out lines without a customer",
    },
    "--every": {
        "help": "keep running at this interval, like '5 minutes', instead of catching up once"
    },
    "--files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "at most this many files in one batch",
    },
    "--snapshot": {
        "help": "afterwards write the current table to this folder as plain Parquet"
    },
}

_TREE_SETTINGS = {
    "trees": "number of boosted trees",
    "depth": "greatest depth of a tree",
    "learning_rate": "weight of each further tree",
    "row_share": "share of the baskets that each tree sees",
    "feature_share": "share of the features that each split chooses from",
    "seed": "seed of both random choices",
    "bins": "most thresholds that are tried for a numeric feature",
    "min_leaf_rows": "fewest baskets in a leaf",
    "category_limit": "most countries that training accepts",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    command = options.pop("command")
    if "trees" in options:
        options["settings"] = TreeSettings(
            **{name: options.pop(name) for name in _TREE_SETTINGS}
        )
    try:
        command(build_session(), **options)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        raise SystemExit(f"tillroll: {error}") from error


def _run(spark: SparkSession, raw: str, output: str, **options: Any) -> None:
    """Run the pipeline from raw files to exported predictions, resuming any earlier run."""
    run_end_to_end(spark, raw, output, **options)


def _import(
    spark: SparkSession, raw: str, output: str, date_formats: list[str]
) -> None:
    """Ingest all CSV files under a directory and write the typed lines and rejected records."""
    import_csv_tree(spark, raw, output, date_formats)


def _clean(
    spark: SparkSession,
    raw: str,
    output: str,
    drop_anonymous: bool,
    date_formats: list[str],
) -> None:
    """Clean raw lines and export them as CSV."""
    clean_files(
        spark, raw, output, keep_anonymous=not drop_anonymous, date_formats=date_formats
    )


def _quality(
    spark: SparkSession, raw: str, clean: str, output: str, date_formats: list[str]
) -> None:
    """Profile raw and clean lines and compare their quality."""
    write_quality_report(spark, raw, clean, output, date_formats).orderBy(
        "ordinal"
    ).show(truncate=False)


def _business(
    spark: SparkSession, clean: str, output: str, date_formats: list[str]
) -> None:
    """Write sales trends, return rates, top products and customer segments."""
    write_business_report(_load_clean_lines(spark, clean, output, date_formats), output)


def _dataset(spark: SparkSession, clean: str, output: str, **options: Any) -> None:
    """Write labelled training and test sets."""
    write_model_dataset(spark, clean, output, **options)


def _train(
    spark: SparkSession,
    clean: str,
    output: str,
    within_days: int | None,
    date_formats: list[str],
    **options: Any,
) -> None:
    """Train a model, report its test metrics and export its predictions."""
    lines = _load_clean_lines(spark, clean, output, date_formats)
    if within_days is None:
        prediction.train_and_predict(lines, output, **options)
    else:
        prediction.predict_returns_within(
            lines, output, horizon_days=within_days, **options
        )


def _tune(
    spark: SparkSession,
    clean: str,
    output: str,
    date_formats: list[str],
    **periods: date,
) -> None:
    """Tune hyperparameters on a validation period and save the best model."""
    tune_model(
        _load_clean_lines(spark, clean, output, date_formats), output, **periods
    ).orderBy("candidate").show()


def _drift(
    spark: SparkSession,
    clean: str,
    output: str,
    date_formats: list[str],
    **options: Any,
) -> None:
    """Write the monthly drift of each model feature relative to the training orders."""
    write_drift_report(
        _load_clean_lines(spark, clean, output, date_formats),
        files.join(output, "feature_drift"),
        **options,
    )


def _diagnose(spark: SparkSession, output: str) -> None:
    """Add curves, confusion matrix and feature importance to the output of 'train' or 'run'."""
    model = ReturnModel.load(spark, files.join(output, prediction.MODEL))
    predictions = sinks.read_csv(
        spark, files.join(output, prediction.PREDICTIONS), PREDICTION
    )
    prediction.write_diagnostics(model, predictions, output).show(truncate=False)


def _score(
    spark: SparkSession,
    clean: str,
    deliveries: str,
    model: str,
    output: str,
    date_formats: list[str],
) -> None:
    """Use a saved model to score the orders that have delivered lines."""
    new_lines = deduplicate_deliveries(clean_lines(_read_deliveries(spark, deliveries)))
    prediction.score_new_lines(
        _load_clean_lines(spark, clean, output, date_formats), new_lines, model, output
    )


def _update(
    spark: SparkSession,
    name: str,
    deliveries: str,
    output: str,
    booked: str | None,
    snapshot: str | None,
    date_formats: list[str],
) -> None:
    """Apply one batch of deliveries to an incremental table."""
    table = INCREMENTAL_TABLES[name](spark, output)
    if booked:
        table.initialize(_load_raw_lines(spark, booked, output, date_formats))
    table.apply(_read_deliveries(spark, deliveries))
    if snapshot:
        sinks.write_table(table.read(), snapshot)


def _stream(
    spark: SparkSession,
    name: str,
    deliveries: str,
    output: str,
    booked: str | None,
    model: str | None,
    every: str | None,
    files_per_batch: int,
    snapshot: str | None,
    date_formats: list[str],
) -> None:
    """Stream deliveries from a landing directory into a table."""
    if name != "scores":
        table = LIVE_TABLES[name](spark, output)
    elif booked and model:
        table = live.StreamingBasketScores(
            spark, output, _load_raw_lines(spark, booked, output, date_formats), model
        )
    else:
        raise ValueError("The table 'scores' needs --booked and --model")
    table.start(
        read_deliveries(spark, deliveries, files_per_batch), every
    ).awaitTermination()
    if snapshot:
        sinks.write_table(table.read(), snapshot)


def _query(spark: SparkSession, name: str, data: str, output: str) -> None:
    """Run a named query and write its result as Parquet."""
    sinks.write_table(named_queries()[name](spark, data), output)


def _load_raw_lines(
    spark: SparkSession, path: str, output: str, date_formats: list[str]
) -> DataFrame:
    return load_lines(
        spark,
        path,
        RAW_LINE,
        files.join(output, REJECTED_RECORDS),
        date_formats=date_formats,
    )


def _load_clean_lines(
    spark: SparkSession, path: str, output: str, date_formats: list[str]
) -> DataFrame:
    rejected_path = files.join(output, CLEAN_REJECTED_RECORDS)
    return load_lines(
        spark, path, CLEAN_LINE, rejected_path, reused=True, date_formats=date_formats
    )


def _read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    files.require_path(spark, path, "deliveries")
    return spark.read.schema(DELIVERY).parquet(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        command_name: str,
        handler: Callable[..., None],
        arguments: str,
        choices: Mapping[str, Any] | None = None,
    ) -> None:
        subparser = subparsers.add_parser(
            command_name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.set_defaults(command=handler)
        if choices:
            choices_help = "\n".join(
                f"{name}: {choice.__doc__.splitlines()[0]}"
                for name, choice in choices.items()
            )
            subparser.add_argument(
                "name", choices=choices, metavar="name", help=choices_help
            )
        for argument in arguments.split():
            if argument != "TREES":
                subparser.add_argument(argument, **_ARGUMENTS[argument])
                continue
            for name, help_text in _TREE_SETTINGS.items():
                default = getattr(DEFAULT_SETTINGS, name)
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    type=type(default),
                    default=default,
                    help=help_text,
                )

    incremental_args = "deliveries output --booked --date-format --snapshot"
    add_command("run", _run, "raw output --date-format --cutoff --cheap-below TREES")
    add_command("import", _import, "raw output --date-format")
    add_command("clean", _clean, "raw output --date-format --drop-anonymous")
    add_command("quality", _quality, "raw clean output --date-format")
    add_command("business", _business, "clean output --date-format")
    add_command(
        "dataset", _dataset, "clean output --date-format --cutoff --cheap-below"
    )
    add_command(
        "train",
        _train,
        "clean output --date-format --cutoff --cheap-below --within-days TREES",
    )
    add_command("tune", _tune, "clean output --date-format --validation-start --cutoff")
    add_command("diagnose", _diagnose, "output")
    add_command("drift", _drift, "clean output --date-format --cutoff --cheap-below")
    add_command("score", _score, "clean deliveries model output --date-format")
    add_command("update", _update, incremental_args, INCREMENTAL_TABLES)
    add_command(
        "stream",
        _stream,
        f"{incremental_args} --model --every --files-per-batch",
        LIVE_TABLES,
    )
    add_command("query", _query, "data output", named_queries())
    return parser
