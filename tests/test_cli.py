import pytest

from tests.support import assert_matches_sql
from tillroll.cli import main
from tillroll.ml.model import ReturnModel
from tillroll.plans import business_sql, deliveries_sql
from tillroll.sources.tables import INVOICE_LINES, LINE_DELIVERIES


def tillroll(*args):
    main([str(arg) for arg in args])


def test_pipeline_runs_end_to_end(spark, sample_dir, tmp_path, capsys):
    raw = INVOICE_LINES.path(sample_dir)
    clean = tmp_path / "clean_lines"
    deliveries = LINE_DELIVERIES.path(sample_dir)
    train_options = ["--depth", 2, "--learning-rate", 0.5, "--cheap-below", 2.5]

    tillroll("clean", raw, tmp_path)
    tillroll("business", clean, tmp_path / "business")
    tillroll(
        "train",
        clean,
        tmp_path / "trained",
        "--trees",
        2,
        "--cutoff",
        "2011-09-01",
        *train_options
    )
    tillroll("diagnose", tmp_path / "trained")
    tillroll(
        "score", clean, deliveries, tmp_path / "trained" / "model", tmp_path / "scored"
    )

    monthly_sales = spark.read.parquet(str(tmp_path / "business" / "monthly_sales"))
    assert_matches_sql(monthly_sales, business_sql.MONTHLY_SALES, sample_dir)
    model = ReturnModel.load(spark, str(tmp_path / "trained" / "model"))
    assert (
        model.trees.getMaxDepth(),
        model.trees.getStepSize(),
        model.cheap_below,
    ) == (2, 0.5, 2.5)
    assert "top_feature" in capsys.readouterr().out
    assert list((tmp_path / "scored" / "predictions").glob("*.csv"))


@pytest.mark.parametrize(
    ("command", "table", "sql"),
    [
        ("update", "months", deliveries_sql.REFRESH_MONTHLY_FIGURES),
        ("stream", "weeks", deliveries_sql.STREAM_WEEKLY_SALES),
    ],
    ids=["update", "stream"],
)
def test_incremental_table_can_be_published_as_snapshot(
    spark, sample_dir, tmp_path, command, table, sql
):
    options = [
        "--booked",
        INVOICE_LINES.path(sample_dir),
        "--snapshot",
        tmp_path / "snapshot",
    ]
    tillroll(
        command, table, LINE_DELIVERIES.path(sample_dir), tmp_path / "stored", *options
    )
    assert_matches_sql(spark.read.parquet(str(tmp_path / "snapshot")), sql, sample_dir)


def test_named_queries_appear_in_help_and_run(spark, sample_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        tillroll("query", "--help")
    assert (
        "monthly_sales: Revenue per month, net of returns." in capsys.readouterr().out
    )

    tillroll("query", "monthly_sales", sample_dir, tmp_path)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), business_sql.MONTHLY_SALES, sample_dir
    )


@pytest.mark.parametrize(
    ("command", "paths"), [("run", 2), ("clean", 2), ("quality", 3), ("dataset", 2)]
)
def test_missing_input_exits_with_clear_error(spark, tmp_path, command, paths):
    with pytest.raises(
        SystemExit, match="tillroll: Cannot read .* there is nothing at .*absent"
    ):
        tillroll(command, *[tmp_path / "absent"] * paths)
