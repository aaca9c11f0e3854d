"""Tests for third-party CSV ingestion: nested directories, multiline records and date formats. All files are synthetic."""

import csv
import random

import pytest

from tests.support import at, make_df, get_physical_plan, settings, collect_sorted
from tillroll.cli import main
from tillroll.jobs import intake
from tillroll.schemas import RAW_LINE
from tillroll.sources.lines import load_lines, read_csv_files


def write_files(root, contents):
    for name, text in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def test_recursive_import_loads_or_reports_every_file(spark, tmp_path):
    names = [
        "a.csv",
        "b.Csv",
        "c.txt",
        "f",
        "2011/03/x.csv",
        "_d.csv",
        ".old/e.csv",
        "2011/_g",
    ]
    contents = {name: f"InvoiceNo,Country\n{i},UK\n" for i, name in enumerate(names)}
    root = write_files(
        tmp_path / "in",
        {**contents, "2011/04/x.csv": "Country,InvoiceNo\rFR,9\r", "_SUCCESS": ""},
    )

    lines = intake.import_csv_tree(spark, root, str(tmp_path / "out"))

    assert collect_sorted(lines, "invoice_no", "country", "file_name", "folder") == [
        *[(str(i), "UK", name, None) for i, name in enumerate(names[:4])],
        ("4", "UK", "2011/03/x.csv", "03"),
        ("9", "FR", "2011/04/x.csv", "04"),
    ]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected_records"))
    assert collect_sorted(rejected, "file_name") == [
        (".old",),
        ("2011/_g",),
        ("_d.csv",),
    ]
    with pytest.raises(ValueError, match="own input"):
        intake.import_csv_tree(spark, root, f"{root}/out")
    with pytest.raises(FileNotFoundError, match="absent"):
        intake.import_csv_tree(spark, str(tmp_path / "absent"), str(tmp_path / "out"))


def test_quoted_fields_are_preserved_across_file_splits(spark, either_plan, tmp_path):
    rng = random.Random(4)

    def random_text():
        return "".join(
            rng.choices(
                ["a", '"', ",", "\n", "\n", "\r\n", "\r", " "], k=rng.randint(1, 6)
            )
        )

    rows = [(str(i), random_text(), random_text()) for i in range(1500)]
    with open(tmp_path / "export.csv", "w", newline="") as file:
        csv.writer(file).writerows([("InvoiceNo", "Description", "Country"), *rows])
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        loaded = read_csv_files(spark, str(tmp_path), RAW_LINE)
    assert collect_sorted(
        loaded.lines(), "invoice_no", "description", "country"
    ) == sorted(rows)
    assert loaded.rejected().count() == 0


def test_malformed_record_does_not_corrupt_adjacent_or_multiline_records(
    spark, tmp_path
):
    text = 'InvoiceNo,Description\n1,"torn\n2,"Mug\nblue\nlarge"\n3,"torn too\n4,"Jar, red"\n5,ruler 12"\n6,Cup\n7,"end'
    loaded = read_csv_files(spark, write_files(tmp_path, {"in.csv": text}), RAW_LINE)
    descriptions = collect_sorted(loaded.records(), "record_no", "description")
    assert descriptions == [(3, "Mug\nblue\nlarge"), (7, "Jar, red"), (9, "Cup")]
    assert collect_sorted(loaded.rejected(), "record_no", "reason") == [
        (record_no, "broken quoting") for record_no in (2, 6, 8, 10)
    ]


def test_infers_best_matching_date_format_per_file(spark, tmp_path, caplog):
    expected = [
        ("day first", "25/4/2011 9:05", 4, False, at("2011-04-25 09:05")),
        ("day first", "3/4/2011 9:05", 4, False, at("2011-04-03 09:05")),
        ("either", "3/4/2011 9:05", 3, True, at("2011-03-04 09:05")),
        ("iso", "2011-03-27 01:30", 1, False, None),
        ("iso", "2011-03-27T01:30:00", 1, False, at("2011-03-27 01:30")),
        ("iso", "2011-03-27T01:30:00", 1, False, at("2011-03-27 01:30")),
        ("none", "2011-02-30 10:00", None, False, None),
        ("none", None, None, False, None),
    ]
    raw_dates = make_df(
        spark, [row[:2] for row in expected], "file_name string, date_text string"
    )
    assert (
        collect_sorted(intake.parse_dates_by_file(raw_dates, str(tmp_path))) == expected
    )
    report = collect_sorted(
        spark.read.parquet(str(tmp_path)), "file_name", "lost_dates"
    )
    assert report == [("day first", 0), ("either", 0), ("iso", 1), ("none", 1)]
    assert sorted(
        message.split()[0] for message in caplog.messages if "null" in message
    ) == ["either", "iso", "none"]


def test_day_first_dates_parse_with_explicit_format_and_warn_otherwise(
    spark, tmp_path, caplog
):
    root = write_files(tmp_path / "in", {"a.csv": "InvoiceDate\n25.03.2011 09:05\n"})
    assert collect_sorted(
        load_lines(spark, root, RAW_LINE, str(tmp_path / "rejected")), "invoice_date"
    ) == [(None,)]
    assert "1 dates" in caplog.text
    main(["import", root, str(tmp_path / "out"), "--date-format", "dd.MM.yyyy HH:mm"])
    imported = spark.read.parquet(str(tmp_path / "out" / "raw_lines"))
    assert collect_sorted(imported, "invoice_date") == [(at("2011-03-25 09:05"),)]


def test_single_line_records_are_not_shuffled_despite_many_multiline_records(
    spark, tmp_path
):
    rows = [(str(i), "Mug\nblue\nlarge" if i % 2 else "Jar", "UK") for i in range(600)]
    with open(tmp_path / "export.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [("InvoiceNo", "Description", "Country"), *rows, ("x", "a\n1,2,3\nb", "FR")]
        )
    low_broadcast_conf = {
        "spark.tillroll.broadcastLimitBytes": "2000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, low_broadcast_conf):
        lines = read_csv_files(spark, str(tmp_path), RAW_LINE).lines()
        assert "hashpartitioning" not in get_physical_plan(lines)
        assert collect_sorted(lines, "invoice_no", "description", "country") == [
            *sorted(rows),
            ("x", "a\n1,2,3\nb", "FR"),
        ]
