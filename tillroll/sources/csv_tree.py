"""Recursive reader for CSV files with headers, with support for quoted multiline fields.

Spark's ``multiLine`` mode reads each file in a single task, and an unclosed quote consumes the rest of the file. This
reader splits files across tasks and parses them line by line in one pass. Only incomplete records keep their raw text;
lines from an opening quote through its closing quote are then concatenated and parsed again.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline,
    instr,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    sort_array,
    split,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tillroll.functions.csv_fields import closes_quote, leaves_quote_open, split_record
from tillroll.operators import csv_records
from tillroll.operators.csv_records import (
    CsvFiles,
    parse_records,
    position_of,
    with_layout,
)
from tillroll.operators.frames import single_row_df, union_all
from tillroll.operators.joins import Lookup
from tillroll.operators.windows import last_before, sliced_window, sum_before
from tillroll.runtime import files
from tillroll.runtime.scratch import materialize, write_and_reload

# A quote that is still open after this many lines is treated as malformed.
MAX_RECORD_LINES = 100_000

_RECORD_KEY_COLUMNS = ["file_name", "record_no"]


def read_csv_tree(spark: SparkSession, root: str, schema: StructType) -> CsvFiles:
    """Read all files at or under ``root`` as CSV, regardless of extension. ``file_name`` is relative to ``root``.

    ``record_no`` is the line on which a record starts. A file whose header has no schema columns is rejected.
    Spark skips files and directories whose names start with ``_`` or ``.``, so each is reported as rejected.
    """
    lines = _read_lines(spark, root)
    layouts = Lookup(with_layout(_extract_headers(lines), schema), ["file_name"])
    records = _parse_records(lines, layouts, schema)
    is_header = (col("record_no") == 1) & (col("status") != csv_records.NO_KNOWN_COLUMN)
    dfs = [
        records.withColumn(
            "status", when(is_header, csv_records.HEADER).otherwise(col("status"))
        )
    ]
    if hidden_paths := files.list_hidden_entries(spark, root):
        hidden_df = single_row_df(spark, explode(lit(hidden_paths)).alias("file_name"))
        dfs.append(hidden_df.withColumn("status", lit(csv_records.UNREAD)))
    return CsvFiles(union_all(dfs), layouts.table, schema)


def _read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read each ``line`` with its line ending and a ``row_id`` that increments within each file ``block``."""
    base_depth = files.depth(spark, root) - (not files.is_folder(spark, root))
    relative_path = regexp_replace(
        "_metadata.file_path", f"^[^:/]+:(?://[^/]*)?(?:/[^/]+){{{base_depth}}}/", ""
    )
    raw_line = concat("value", lit("\n"))
    has_bare_cr = instr("value", "\r").between(1, length("value") - 1)
    return (
        spark.read.text(root, lineSep="\n", recursiveFileLookup=True)
        .select(
            url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            explode(
                when(has_bare_cr, split(raw_line, "(?<=\r)(?!\n)")).otherwise(
                    array(raw_line)
                )
            ).alias("line"),
        )
        .withColumn("row_id", monotonically_increasing_id())
    )


def _strip_line_ending(line: Column | str) -> Column:
    return rtrim(line, lit("\r\n"))


def _extract_headers(lines: DataFrame) -> DataFrame:
    first_blocks = lines.filter(col("block") == 0).groupBy("file_name")
    # Including collect_set makes Spark use hash aggregation. With only min_by on a string, it would sort all lines.
    header = when(array_size(collect_set("block")) > 0, min_by("line", "row_id"))
    return first_blocks.agg(_strip_line_ending(header).alias("header"))


def _parse_lines(
    lines: DataFrame,
    layouts: Lookup,
    schema: StructType,
    extra_cols: list[Column | str],
) -> DataFrame:
    no_known_cols = (
        col("width").isNotNull() & coalesce(*map(position_of, schema.names)).isNull()
    )
    records = layouts.join(lines).withColumn("csv_record", _strip_line_ending("line"))
    parsed_df = parse_records(
        records,
        schema,
        [*extra_cols, when(no_known_cols, col("csv_record")).alias("foreign")],
    )
    status = when(isnull("foreign"), col("status")).otherwise(
        csv_records.NO_KNOWN_COLUMN
    )
    return parsed_df.withColumns(
        {"status": status, "csv_record": coalesce("foreign", "csv_record")}
    ).drop("foreign")


def _parse_records(lines: DataFrame, layouts: Lookup, schema: StructType) -> DataFrame:
    """Parse lines and reassemble multiline records. Complete single-line records bypass the reassembly joins."""
    partial_text = when(array_size("fields") == col("width"), None).otherwise(
        col("line")
    )
    parsed_df = _add_line_numbers(
        write_and_reload(
            _parse_lines(
                lines, layouts, schema, ["block", "row_id", partial_text.alias("line")]
            ),
            "parsed",
        )
    )
    complete_df = parsed_df.filter(isnull("line"))
    partial_df = parsed_df.filter(isnotnull("line"))

    multiline_df = write_and_reload(
        _find_multiline_record_lines(partial_df).join(
            partial_df.select(*_RECORD_KEY_COLUMNS, "line"), _RECORD_KEY_COLUMNS, "left"
        ),
        "inside_quotes",
    )
    missing_text_df = multiline_df.filter(isnull("line")).drop("line")
    if not missing_text_df.isEmpty():
        # These lines inside quoted fields were misclassified as complete records, so their raw text must be reread.
        misclassified = Lookup(missing_text_df, _RECORD_KEY_COLUMNS)
        raw_lines = _add_line_numbers(write_and_reload(lines, "lines")).select(
            *_RECORD_KEY_COLUMNS, "line"
        )
        complete_df = misclassified.exclude(complete_df)
        multiline_df = multiline_df.dropna(subset="line").unionByName(
            misclassified.join(raw_lines)
        )

    sorted_lines = sort_array(collect_list(struct("record_no", "line")))
    grouped_df = multiline_df.groupBy("file_name", "first_no").agg(
        sorted_lines.alias("lines")
    )
    merged_text = array_join("lines.line", "")
    merged_record = array(
        struct(col("first_no").alias("record_no"), merged_text.alias("line"))
    )
    # Two unrelated malformed lines can look like one record's start and end. If so, keep each line as its own record.
    records = when(
        split_record(_strip_line_ending(merged_text)).isNotNull(), merged_record
    ).otherwise(col("lines"))
    reparsed_df = _parse_lines(
        grouped_df.select("file_name", inline(records)), layouts, schema, ["record_no"]
    )
    unmatched_df = partial_df.join(
        multiline_df.select(_RECORD_KEY_COLUMNS), _RECORD_KEY_COLUMNS, "left_anti"
    ).select(reparsed_df.columns)
    return complete_df.select(reparsed_df.columns).union(
        write_and_reload(reparsed_df.union(unmatched_df), "rejoined")
    )


def _add_line_numbers(df: DataFrame) -> DataFrame:
    """Add 1-based line numbers per file, even for files split across tasks. Only one row per block is shuffled."""
    blocks = df.groupBy("file_name", "block").agg(
        count("*").alias("size"), F.max("row_id").alias("last_id")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = blocks.select(
        "file_name", "block", (last_line_no - col("last_id")).alias("shift")
    )
    return (
        Lookup(offsets, ["file_name", "block"])
        .join(df)
        .withColumn("record_no", col("row_id") + col("shift"))
    )


def _find_multiline_record_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the key of each line from an opening quote through its closing quote, with the opening line's number.

    Only a line with an odd number of quotes can open or close a record, and some could do both. In a chain where each
    such line could close the previous one, lines are paired in order: first with second, third with fourth, and so on.
    """
    line = col("line")
    odd_quotes_df = parsed_df.filter(regexp_count(line, lit('"')) % 2 == 1).select(
        *_RECORD_KEY_COLUMNS,
        leaves_quote_open(line).alias("opens"),
        closes_quote(_strip_line_ending(line)).alias("closes"),
    )
    window_aggs = {
        "previous": last_before(struct("record_no", "opens")),
        "index": sum_before(lit(1)),
    }
    first_no = col("previous.record_no")
    closes_previous = (
        col("previous.opens")
        & col("closes")
        & (col("record_no") - first_no < MAX_RECORD_LINES)
    )
    chained_df = sliced_window(
        odd_quotes_df, ["file_name"], ["record_no"], **window_aggs
    ).withColumn("chained", closes_previous.eqNullSafe(True))
    chain_start = last_before(when(~col("chained"), col("index")))
    return (
        sliced_window(chained_df, ["file_name"], ["record_no"], chain_start=chain_start)
        .filter(col("chained") & ((col("index") - col("chain_start")) % 2 == 1))
        .select(
            "file_name",
            first_no.alias("first_no"),
            explode(sequence(first_no, "record_no")),
        )
        .toDF("file_name", "first_no", "record_no")
    )
