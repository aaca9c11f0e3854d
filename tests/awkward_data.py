"""Small edge-case tables with ties, nulls, duplicates, skewed keys and unusual text.

All data is synthetic, including the deliberately corrupted CSV records.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import write_parquet
from tillroll.schemas import CLEAN_LINE, CSV_HEADERS, RAW_LINE
from tillroll.sources import tables

BOM = "\N{BYTE ORDER MARK}"

# These two sort one way by code point and the other way in UTF-16.
GIFT = "\N{WRAPPED PRESENT}"
WIDE_Z = "\N{FULLWIDTH LATIN CAPITAL LETTER Z}"

BLANKS = [
    None,
    "",
    " ",
    "\t\n",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\x1c\x85",
    "\N{LINE SEPARATOR}",
]
DESCRIPTIONS = [
    "Mug",
    "mug",
    "Mug ",
    " Mug",
    "NA",
    GIFT,
    WIDE_Z,
    "\N{ZERO WIDTH SPACE}",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    '12" ruler, "boxed"',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "#1",
    "long, " * 2000,
]
TIMES = [
    None,
    datetime(2010, 12, 31, 23, 59),
    datetime(2011, 1, 2, 23, 0),
    datetime(2011, 1, 3, 1, 0),
    datetime(2011, 2, 25, 1, 30),
    datetime(2011, 3, 27, 1, 30),
    datetime(2011, 3, 28, 1, 45),
    datetime(2011, 8, 15, 12, 0, 0, 250),
    datetime(2011, 9, 1),
    datetime(2011, 9, 30, 23, 59),
    datetime(2011, 10, 1),
    datetime(2011, 10, 30, 1, 30),
    datetime(2011, 11, 1, 9, 0),
    datetime(2011, 12, 1, 9, 0),
]

RAW_HEADER = ",".join(CSV_HEADERS[name] for name in RAW_LINE.names)
CORRUPTED_RECORDS = [
    "",
    " ",
    RAW_HEADER,
    BOM + RAW_HEADER,
    "7,A",
    "7,A,Mug,1,2011-01-03 10:00:00,2,1,UK,",
    '7,A,"torn off',
    '7,A,12" ruler,1',
    '7,A,"Mug"x,1',
    '7,A,"""",6.0,3/27/2011 1:30,0.0005,12.0.0,""',
    "7,A,N/A,6.00,2/30/2011 9:05,1e3,.0,null",
    "7,A,na, 6,2011-1-3 10:00:00,.5,NA.0,UK",
    "7,A,Mug,+6,2011-01-03 24:00:00,999999999.9995,1,UK",
    "7,A,Mug,9223372036854775808,0000-01-01 00:00:00,-1.2345,1,UK",
    '7,A,Mug,"1,5",2011-01-03T10:00:00,inf,1,UK',
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write all five tables to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    rows_by_table = {
        tables.INVOICE_LINES: _generate_lines(rng, range(100)),
        tables.LINE_DELIVERIES: _generate_deliveries(rng),
        tables.RAW_CSV_RECORDS: _generate_raw_records(rng),
        tables.CLEAN_CSV_RECORDS: _generate_clean_records(rng),
        tables.SCORED_ORDERS: _generate_scored_orders(rng),
    }
    for table, rows in rows_by_table.items():
        write_parquet(table.path(str(output_dir)), rows, table.schema)
    return str(output_dir)


def write_learnable_ledger(output_dir: Path) -> str:
    """Write a ledger in which expensive products are usually returned, and returns occur in the early morning.

    The ledger includes edge-case lines and is written both as a table and as CSV records. Returns the output path.
    """
    rng = random.Random(8)
    rows = _generate_lines(rng, range(40))
    for invoice_number in range(1000, 2200):
        day = datetime(2011, 1, 1) + timedelta(days=rng.randrange(350))
        is_expensive = rng.random() < 0.3
        product = (f"P{invoice_number}", "Mug")
        quantity = rng.randint(1, 9)
        shared_fields = (
            Decimal(rng.randint(20, 40) if is_expensive else rng.randint(1, 9)),
            str(invoice_number % 50),
            "UK",
        )
        rows.append(
            (
                str(invoice_number),
                *product,
                quantity,
                day + timedelta(hours=rng.randint(9, 17)),
                *shared_fields,
            )
        )
        if rng.random() < (0.9 if is_expensive else 0.03):
            returned_at = day + timedelta(
                days=rng.randint(1, 20), hours=rng.randint(6, 10)
            )
            rows.append(
                (f"C{invoice_number}", *product, -quantity, returned_at, *shared_fields)
            )
    lines_by_file = {
        "ledger.csv": _to_csv_lines(RAW_LINE.names, [*map(_row_to_dict, rows)])
        + CORRUPTED_RECORDS
    }
    for table, table_rows in (
        (tables.INVOICE_LINES, rows),
        (tables.RAW_CSV_RECORDS, _to_file_records(rng, lines_by_file)),
    ):
        write_parquet(table.path(str(output_dir)), table_rows, table.schema)
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write all five tables with no rows to ``output_dir`` and return its path."""
    for table in vars(tables).values():
        if isinstance(table, tables.Table):
            write_parquet(table.path(str(output_dir)), [], table.schema)
    return str(output_dir)


def _generate_lines(rng: random.Random, invoice_numbers: range) -> list[tuple]:
    def maybe_replace(value, *alternatives):
        return value if rng.random() < 0.93 else rng.choice([None, *alternatives])

    rows = []
    for invoice_number in invoice_numbers:
        # Seed by invoice number so that an invoice has the same keys in every table.
        invoice_rng = random.Random(invoice_number)
        invoice = invoice_rng.choice(["", "", "", "", "C", "C", "c", " C"]) + str(
            invoice_number
        )
        customer = invoice_rng.choice(
            ["7"] * 6 + [None, None, "Anonymous", "", *map(str, range(8, 14))]
        )
        country = invoice_rng.choice(
            ["UK", "UK", "UK", "UK ", "uk", "Korea, Republic of", GIFT, WIDE_Z]
        )
        timestamp = rng.choice(TIMES)
        for _ in range(rng.randint(1, 6)):
            row = (
                maybe_replace(invoice),
                maybe_replace(
                    rng.choice(["A", "A", "a", "B", "007"]), "", f"rare{invoice_number}"
                ),
                rng.choice(DESCRIPTIONS + BLANKS),
                maybe_replace(rng.choice([-3, -1, 0, 1, 1, 3, 5000])),
                maybe_replace(timestamp, *TIMES),
                maybe_replace(
                    Decimal(
                        rng.choice(
                            [
                                "-1",
                                "0",
                                "0.001",
                                "0.1",
                                "0.999",
                                "1",
                                "1.1",
                                "2.2",
                                "3.3",
                            ]
                        )
                    )
                ),
                maybe_replace(customer),
                maybe_replace(country, "FR"),
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    first_day = datetime(2011, 12, 15)
    rows = [
        (100 * index, first_day + timedelta(hours=rng.randrange(120)), *row)
        for index, row in enumerate(_generate_lines(rng, range(70, 150)))
    ]
    return rows + rng.choices(rows, k=60)


def _generate_raw_records(rng: random.Random) -> list[tuple]:
    column_names = RAW_LINE.names
    columns_by_file = {
        "plain.csv": column_names,
        "reversed.csv": column_names[::-1],
        "no customer.csv": [name for name in column_names if name != "customer_id"],
        "only countries.csv": ["country", "unknown"],
        "repeated column.csv": [*column_names, "invoice_no"],
    }
    lines_by_file = {
        name: _to_csv_lines(
            columns, [*map(_row_to_dict, _generate_lines(rng, range(30)))]
        )
        for name, columns in columns_by_file.items()
    }
    lines_by_file["corrupted.csv"] = [BOM + RAW_HEADER, *CORRUPTED_RECORDS]
    lines_by_file["quoted.csv"] = [
        BOM + '"InvoiceNo","Quantity","Quantity"',
        '"1","2","3"',
    ]
    lines_by_file["header only.csv"] = [RAW_HEADER]
    lines_by_file["broken header.csv"] = ['InvoiceNo,"StockCode', "1,A", ""]
    return _to_file_records(rng, lines_by_file)


def _generate_clean_records(rng: random.Random) -> list[tuple]:
    def add_derived_fields(row: tuple) -> dict:
        fields = _row_to_dict(row)
        is_return = str(fields["invoice_no"]).startswith("C")
        total_price = float(fields["quantity"] or 0) * float(fields["unit_price"] or 0)
        return {
            **fields,
            "is_return": rng.choice([is_return] * 9 + [not is_return, "maybe", None]),
            "total_price": rng.choice([total_price] * 9 + [1, None]),
        }

    columns_by_file = {
        "first.csv": CLEAN_LINE.names,
        "second.csv": sorted(CLEAN_LINE.names),
    }
    lines_by_file = {
        name: _to_csv_lines(
            columns, [*map(add_derived_fields, _generate_lines(rng, range(40)))]
        )
        for name, columns in columns_by_file.items()
    }
    lines_by_file["good.csv"] = [
        lines_by_file["first.csv"][0],
        "1,A,Mug,12.0,1/3/2011 9:05,1.1,7,UK,False,13.200000000000001",
    ]
    return _to_file_records(rng, lines_by_file)


def _generate_scored_orders(rng: random.Random) -> list[tuple]:
    tied_scores = [
        0.0,
        -0.0,
        0.25,
        0.5,
        0.5,
        math.nextafter(0.5, 1),
        1.0,
        5e-324,
        math.nan,
    ]
    countries = ["UK", "UK", "UK", " UK ", "NA", "", 'Korea, "South"', GIFT]
    scores = [rng.choice([rng.random(), rng.choice(tied_scores)]) for _ in range(300)]
    return [
        *[
            (str(n), "7", rng.choice(countries), rng.choice([0, 0, 1, 2]), score)
            for n, score in enumerate(scores)
        ],
        ("1", "8", "only sales", 0, 0.9),
        ("2", "8", "only returns", 1, 0.1),
        ("3", "8", "unscored", 1, math.nan),
    ]


def _row_to_dict(row: tuple) -> dict:
    return dict(zip(RAW_LINE.names, row, strict=True))


def _to_csv_lines(columns: list[str], rows: list[dict]) -> list[str]:
    def format_record(values: list) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(values)
        return buffer.getvalue().replace("\n", " ").replace("\r", " ")

    header = format_record([CSV_HEADERS.get(name, name) for name in columns])
    return [
        header,
        *[format_record([row.get(name) for name in columns]) for row in rows],
    ]


def _to_file_records(
    rng: random.Random, lines_by_file: dict[str, list[str]]
) -> list[tuple]:
    rows = [
        (name, line_number, line)
        for name, lines in lines_by_file.items()
        for line_number, line in enumerate(lines, start=rng.randrange(-2, 20))
    ]
    rng.shuffle(rows)
    return rows
