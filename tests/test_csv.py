"""Tests for CSV loading and export. All malformed records are synthetic."""

import csv
import gzip
import io
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, transform
from pyspark.sql.types import BooleanType, LongType, TimestampNTZType

from tests.awkward_data import GIFT, BOM, RAW_HEADER
from tests.support import (
    assert_rows,
    at,
    make_df,
    make_line,
    settings,
    collect_sorted,
    write_csv_files,
)
from tillroll.functions.csv_fields import parse_as, split_record, unquote
from tillroll.jobs.cleaning import clean_files
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.conform import conform_to_schema
from tillroll.plans.inputs import load_clean_ledger
from tillroll.runtime.scratch import new_scratch_path
from tillroll.schemas import CLEAN_LINE, PREDICTION, PRICE, RAW_LINE
from tillroll.sources import sinks
from tillroll.sources.lines import load_lines, read_csv_files
from tillroll.sources.tables import RAW_CSV_RECORDS


def load(spark, path, schema):
    return load_lines(spark, str(path), schema, new_scratch_path(spark, "rejected"))


def random_special_chars(rng):
    """Return a short random string drawn mostly from characters that CSV tools treat specially."""
    return "".join(
        rng.choices(f'a"",\\ #\t\r\n\x00\x85{BOM}{GIFT}', k=rng.randint(0, 4))
    )


def evaluate(spark, expr_fn, texts):
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", expr_fn(col("text"))).collect())


def test_split_record_follows_rfc_4180(spark):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        ' a ,"\\",b': [" a ", "\\", "b"],
        '"' + '"",' * 50_000 + '"': ['",' * 50_000],
        '"open': None,
        'in"side': None,
        '"closed"early': None,
        ' "padded"': None,
    }
    assert (
        evaluate(spark, lambda text: transform(split_record(text), unquote), expected)
        == expected
    )


def test_split_record_parses_python_csv_writer_output(spark):
    rng = random.Random(2)
    expected = {}
    for _ in range(2000):
        fields = [random_special_chars(rng) for _ in range(rng.randint(2, 5))]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        expected[buffer.getvalue().removesuffix("\r\n")] = fields
    assert (
        evaluate(spark, lambda text: transform(split_record(text), unquote), expected)
        == expected
    )


def test_prediction_export_round_trips_random_text_and_scores(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        (
            random_special_chars(rng),
            random_special_chars(rng),
            rng.choice([random_special_chars(rng), None]),
            0,
            1,
            rng.random() ** 40,
        )
        for _ in range(5000)
    ]
    predictions = make_df(spark, rows, PREDICTION)
    assert collect_sorted(
        sinks.export_predictions(predictions, str(tmp_path))
    ) == collect_sorted(predictions)


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            LongType(),
            {"12": 12, "-12.0": -12, "007": 7},
            ["1.5", "1.00", "+1", " 1", "1\n", "1e3", "9" * 19],
        ),
        (
            PRICE,
            {
                "2": Decimal(2),
                "0.0005": Decimal("0.001"),
                "-1.2345": Decimal("-1.235"),
                "1." + "0" * 60: Decimal(1),
            },
            [".5", "5.", "1e3", "inf", "1,5", "999999999.9995", "9" * 60],
        ),
        (
            TimestampNTZType(),
            {
                "2011-03-27 01:30:00": at("2011-03-27 01:30"),
                "3/4/2011 9:05": at("2011-03-04 09:05"),
            },
            [
                "2011-03-04",
                "2011-3-4 09:05:00",
                "2/29/2011 9:05",
                "13/1/2011 9:05",
                "2011-03-04 09:05:60",
            ],
        ),
        (BooleanType(), {"True": True, "False": False}, ["true", "1", "maybe"]),
    ],
    ids=["quantity", "price", "time", "flag"],
)
def test_parse_as_converts_valid_values_and_nulls_invalid_values(
    spark, data_type, valid, invalid
):
    expected = {**valid, **dict.fromkeys(invalid)}
    assert evaluate(spark, lambda text: parse_as(text, data_type), expected) == expected


def test_loads_files_with_different_layouts(spark, tmp_path):
    (tmp_path / "a+b 1%.csv").write_text(
        f'{BOM}{RAW_HEADER}\r\n1,A,"Mug, red",6.0,3/4/2011 9:05,2.5,17850.0,UK\r\n\r\n2,B,"torn\r\n3,C,NA,six\r\n',
        encoding="utf-8",
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b"Country,RowNo,InvoiceNo\nFR,1,C4\nFR,2,5,extra")
    )
    (tmp_path / "notes.txt").write_text("not data")

    files = read_csv_files(spark, str(tmp_path), RAW_LINE)

    assert collect_sorted(files.lines()) == [
        (
            "a+b 1%.csv",
            *make_line(
                "1", "A", 6, "2011-03-04 09:05", "2.5", "17850", text="Mug, red"
            ),
        ),
        ("a+b 1%.csv", "3", "C", *[None] * 6),
        ("b.csv.gz", "C4", *[None] * 6, "FR"),
    ]
    assert collect_sorted(files.rejected()) == [
        ("a+b 1%.csv", 4, '2,B,"torn', "broken quoting"),
        ("b.csv.gz", 3, "FR,2,5,extra", "extra fields"),
        ("notes.txt", 1, "not data", "no known column"),
    ]
    assert collect_sorted(files.audit()) == [
        ("a+b 1%.csv", 4, 1, 1, 2, 1, 0, 0),
        ("b.csv.gz", 2, 0, 1, 1, 0, 0, 0),
        ("notes.txt", 1, 0, 1, 0, 0, 0, 0),
    ]


def test_line_numbers_are_preserved_across_file_splits(
    spark, either_plan, sample_dir, tmp_path
):
    records = RAW_CSV_RECORDS.read(spark, sample_dir)
    csv_dir = write_csv_files(records, tmp_path)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        from_files = read_csv_files(spark, csv_dir, RAW_LINE)
    from_table = read_csv_files(spark, RAW_CSV_RECORDS.path(sample_dir), RAW_LINE)
    assert_rows(from_files.records(), from_table.records())
    assert_rows(from_files.rejected(), from_table.rejected())
    assert_rows(from_files.audit(), from_table.audit())


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing at .*absent"):
        load(spark, tmp_path / "absent", RAW_LINE)
    with pytest.raises(FileNotFoundError, match="csv"):
        load(spark, tmp_path, RAW_LINE)


def test_load_rejects_partially_written_output(spark, tmp_path):
    (tmp_path / "part-00000.csv").write_text("InvoiceNo\n1\n")
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(FileNotFoundError, match="not finished"):
        load(spark, tmp_path, RAW_LINE)


def test_line_export_round_trips(spark, awkward_dir, tmp_path):
    lines = load_clean_ledger(spark, awkward_dir)
    sinks.export_lines(lines.repartition(3), str(tmp_path))
    loaded = load(spark, tmp_path, CLEAN_LINE)
    assert loaded.dtypes == lines.dtypes
    assert_rows(loaded, lines)


def test_loads_single_exported_part_file(spark, small_ledger, tmp_path):
    lines = clean_lines(small_ledger)
    sinks.export_lines(lines.coalesce(1), str(tmp_path))
    (part_file,) = tmp_path.glob("part-*.csv")
    assert_rows(load(spark, part_file, CLEAN_LINE), lines)


def test_prediction_export_overwrites_and_adds_bom_and_header_to_each_file(
    spark, tmp_path
):
    rows = [(str(i), "7", ' Korea, "South" ', 0, 0, 0.1 + 0.2) for i in range(6)]
    sinks.export_predictions(
        make_df(spark, rows * 2, PREDICTION).repartition(5), str(tmp_path)
    )
    sinks.export_predictions(
        make_df(spark, rows, PREDICTION).repartition(2), str(tmp_path)
    )

    exported_rows = []
    for part_file in tmp_path.glob("part-*.csv"):
        header, *records = part_file.read_text(encoding="utf-8").splitlines()
        assert (
            header
            == BOM
            + "InvoiceNo,CustomerID,Country,TrueReturn,PredictedReturn,ProbReturn"
        )
        exported_rows += csv.reader(records)
    assert sorted(exported_rows) == [[str(value) for value in row] for row in rows]


def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "thesis.txt"
    unrelated_file.write_text("only copy")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError, match="Refusing"):
            sinks.write_table(spark.range(1), str(path))
    assert unrelated_file.read_text() == "only copy"


def test_third_party_table_is_conformed_to_schema(spark, tmp_path):
    nan = float("nan")
    df = make_df(
        spark,
        [
            (536365, 6.0, "12/1/2010 8:26", 2.55, 17850000.0, "x"),
            (None, 1.5, "soon", nan, nan, "y"),
        ],
        "InvoiceNo long, Quantity double, InvoiceDate string, UnitPrice double, CustomerID double, Other string",
    )
    assert conform_to_schema(df, RAW_LINE).columns == [
        "invoice_no",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
    ]

    df.write.parquet(str(tmp_path / "lines"))
    lines = load(spark, tmp_path / "lines", RAW_LINE)
    assert lines.schema == RAW_LINE
    assert collect_sorted(lines) == [
        make_line(
            "536365", None, 6, "2010-12-01 08:26", "2.55", "17850000", None, None
        ),
        (None,) * 8,
    ]


@pytest.mark.parametrize(
    ("text", "pattern"),
    [("2011-03-27T01:30", None), ("27.03.2011 01:30", "dd.MM.yyyy HH:mm")],
)
def test_timestamp_strings_are_parsed_without_timezone_conversion(spark, text, pattern):
    df = make_df(spark, [(text,), ("pending",)], "InvoiceDate string")
    assert collect_sorted(conform_to_schema(df, RAW_LINE, time_pattern=pattern)) == [
        (at("2011-03-27 01:30"),),
        (None,),
    ]


def test_partitioned_ledger_loads_with_partition_column(spark, small_ledger, tmp_path):
    small_ledger.write.partitionBy("country").parquet(str(tmp_path / "ledger"))
    assert_rows(load(spark, tmp_path / "ledger", RAW_LINE), small_ledger)


def test_load_writes_rejected_records_and_logs_warning(spark, tmp_path, caplog):
    (tmp_path / "in.csv").write_text("InvoiceNo\n1\n2,extra\n")
    lines = load_lines(
        spark, str(tmp_path / "in.csv"), RAW_LINE, str(tmp_path / "rejected")
    )
    assert collect_sorted(lines, "invoice_no") == [("1",)]
    assert collect_sorted(spark.read.parquet(str(tmp_path / "rejected"))) == [
        ("in.csv", 3, "2,extra", "extra fields")
    ]
    assert "1 records" in caplog.text


def test_clean_files_refuses_to_overwrite_input(spark, tmp_path):
    with pytest.raises(ValueError, match="own input"):
        clean_files(spark, f"file://{tmp_path}/clean_lines/", str(tmp_path))
