"""Resumable end-to-end pipeline from raw CSV files to exported predictions."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from tillroll.jobs.cleaning import CLEAN_LINES, REJECTED_RECORDS
from tillroll.jobs.intake import RAW_LINES
from tillroll.jobs.prediction import MODEL, PREDICTIONS, publish_predictions
from tillroll.jobs.quality_report import COMPARISON, write_comparison
from tillroll.ml import experiments
from tillroll.ml.model import DEFAULT_SETTINGS, ReturnModel, TreeSettings
from tillroll.operators.baskets import CHEAP_BELOW
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.features import DEFAULT_CUTOFF, order_features
from tillroll.runtime import files
from tillroll.schemas import PREDICTION, RAW_LINE
from tillroll.sources import sinks
from tillroll.sources.lines import load_lines

ORDERS = "order_features"

log = logging.getLogger(__name__)


def run_end_to_end(
    spark: SparkSession,
    raw_path: str,
    output: str,
    cutoff: date = DEFAULT_CUTOFF,
    settings: TreeSettings = DEFAULT_SETTINGS,
    cheap_below: float = CHEAP_BELOW,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load, clean, compare, build features, train and predict, then return the exported predictions.

    Each stage reads its upstream results from ``output``. A stage is skipped if it and all upstream stages
    already completed with the same input files, cutoff and settings; otherwise it is rerun.
    """
    files.require_path(spark, raw_path, "raw lines")
    pipeline = _PipelineStages(
        spark, raw_path, output, cutoff, settings, cheap_below, date_formats
    )
    stages = [
        (
            pipeline.load,
            {
                "input": _fingerprint_files(spark, raw_path),
                "date_formats": list(date_formats),
            },
        ),
        (pipeline.clean, {}),
        (pipeline.compare, {}),
        (pipeline.build_features, {"cheap_below": cheap_below}),
        (pipeline.train, {"cutoff": cutoff.isoformat(), **asdict(settings)}),
        (pipeline.predict, {}),
    ]
    planned_stages = [{"stage": stage.__name__, **params} for stage, params in stages]
    progress_log = files.Journal(spark, files.join(output, "progress"))
    completed_stages = progress_log.latest() or []
    for index, (stage, _) in enumerate(stages):
        if completed_stages[: index + 1] == planned_stages[: index + 1]:
            log.info("Reusing stage %s", stage.__name__)
            continue
        log.info("Running stage %s", stage.__name__)
        # Invalidate this stage and all downstream stages before overwriting any of their output.
        progress_log.append(planned_stages[:index])
        stage()
        progress_log.append(planned_stages[: index + 1])
    return sinks.read_csv(spark, files.join(output, PREDICTIONS), PREDICTION)


@dataclass(frozen=True)
class _PipelineStages:
    spark: SparkSession
    raw_path: str
    output: str
    cutoff: date
    settings: TreeSettings
    cheap_below: float
    date_formats: Sequence[str]

    def load(self) -> None:
        rejected_path = self._path(REJECTED_RECORDS)
        raw_lines = load_lines(
            self.spark,
            self.raw_path,
            RAW_LINE,
            rejected_path,
            date_formats=self.date_formats,
        )
        sinks.write_table(raw_lines, self._path(RAW_LINES))

    def clean(self) -> None:
        sinks.export_lines(clean_lines(self._read(RAW_LINES)), self._path(CLEAN_LINES))

    def compare(self) -> None:
        raw_lines = self._read(RAW_LINES)
        write_comparison(raw_lines, clean_lines(raw_lines), self._path(COMPARISON))

    def build_features(self) -> None:
        # Cleaning the typed lines on the fly is cheaper than parsing the exported CSV.
        sinks.write_table(
            order_features(clean_lines(self._read(RAW_LINES)), self.cheap_below),
            self._path(ORDERS),
        )

    def train(self) -> None:
        experiment = experiments.train_return_model(
            self._read(ORDERS), self.cutoff, self.settings
        )
        replace(experiment.model, cheap_below=self.cheap_below).save(
            self.spark, self._path(MODEL)
        )

    def predict(self) -> None:
        _, test = experiments.split_labelled_orders(self._read(ORDERS), self.cutoff)
        predictions = ReturnModel.load(self.spark, self._path(MODEL)).score(test)
        publish_predictions(predictions.select(PREDICTION.names), self.output)

    def _path(self, name: str) -> str:
        return files.join(self.output, name)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))


def _fingerprint_files(spark: SparkSession, path: str) -> int | None:
    """Hash the paths, sizes and modification times of the files under ``path`` without reading their contents."""
    listing = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return listing.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[
        0
    ]
