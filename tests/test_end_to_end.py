import logging
from datetime import date

import pytest

from tests.support import (
    SMALL_TREE_SETTINGS,
    Stopped,
    assert_rows,
    connect_duckdb,
    stopping,
    write_csv_files,
)
from tillroll.jobs.end_to_end import run_end_to_end
from tillroll.ml.model import ReturnModel
from tillroll.plans import inputs_sql, loading_sql, models, orders_sql
from tillroll.schemas import BASKET_KEYS
from tillroll.sources import sinks
from tillroll.sources.tables import RAW_CSV_RECORDS


def test_reruns_skip_only_completed_up_to_date_stages(
    spark, sample_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "tillroll")
    raw_dir = write_csv_files(RAW_CSV_RECORDS.read(spark, sample_dir), tmp_path / "raw")
    output = tmp_path / "output"

    def run(cutoff=date(2011, 10, 1)):
        caplog.clear()
        return run_end_to_end(
            spark, raw_dir, str(output), cutoff, SMALL_TREE_SETTINGS
        ).collect()

    def get_executed_stages():
        return [
            message.split()[-1]
            for message in caplog.messages
            if message.startswith("Running stage")
        ]

    expected = models.returns_end_to_end(
        spark, sample_dir, settings=SMALL_TREE_SETTINGS
    )
    baskets_sql = orders_sql.baskets(
        inputs_sql.clean_lines_sql(f"({loading_sql.LOAD_RAW_CSV})")
    )
    test_baskets = connect_duckdb(sample_dir).sql(
        f"""SELECT invoice_no, customer_id, country, is_return::INT FROM {baskets_sql}
            WHERE invoice_date >= '2011-10-01' OR invoice_date IS NULL"""
    )
    assert_rows(expected.select(*BASKET_KEYS, "true_return"), test_baskets.fetchall())

    with stopping(sinks, "write_csv", afterwards=True), pytest.raises(Stopped):
        run()
    assert get_executed_stages() == ["load", "clean"]
    assert_rows(run(), expected)
    assert get_executed_stages() == [
        "clean",
        "compare",
        "build_features",
        "train",
        "predict",
    ]
    expected_outputs = {
        "rejected_records",
        "clean_lines",
        "quality_comparison",
        "order_features",
        "model",
        "roc_auc",
    }
    assert expected_outputs < {path.name for path in output.iterdir()}

    assert_rows(run(), expected)
    assert get_executed_stages() == []

    # An interrupted run with a different cutoff overwrites the model, so the next run must not reuse it.
    with stopping(ReturnModel, "save", afterwards=True), pytest.raises(Stopped):
        run(date(2011, 6, 1))
    assert_rows(run(), expected)
    assert get_executed_stages() == ["train", "predict"]

    (tmp_path / "raw" / "late.csv").write_text(
        "InvoiceNo,UnitPrice,Country\nC1,2.5,UK\n"
    )
    assert len(run()) == expected.count() + 1
    assert get_executed_stages()[0] == "load"


def test_missing_input_fails_before_writing_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw lines"):
        run_end_to_end(spark, str(tmp_path / "absent"), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()
