import io
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import (
    assert_same_rows,
    replace_random_words,
    generate_text,
    find_repeated_spans,
    table,
    with_edge_case_rows,
)
from tests.support import get_physical_plan, collect_sorted
from tillroll.llm import bwt
from tillroll.llm.anchors import compute_fragments
from tillroll.llm.arrays import to_text_buffer
from tillroll.llm.repeats import drop_repeats, remove_repeats

PASSAGE = generate_text(1, 200)
GROUP_SHIFT_AND_TEXT = st.tuples(
    st.integers(0, 2), st.integers(0, 3), st.text("ab\x00", min_size=1)
)


def expected_rows(rows, min_length):
    for (doc_id, text), spans in zip(
        rows, find_repeated_spans([text for _, text in rows], min_length), strict=True
    ):
        deduped = bytearray((text or "").encode())
        for start, end in reversed(spans):
            del deduped[start:end]
        yield doc_id, len((text or "").encode()), spans, bytes(deduped)


@settings(deadline=None)
@given(st.lists(GROUP_SHIFT_AND_TEXT, min_size=1, max_size=12))
def test_bwt_files_store_sorted_suffixes_and_lcp_arrays(entries):
    groups, shifts, texts = zip(*sorted(entries), strict=True)
    columns = bwt.build_aligned_columns(
        to_text_buffer(pa.array(texts)), np.array(shifts)
    )
    files = (io.BytesIO(), io.BytesIO())
    bwt.build(columns, np.array(groups), *files)
    for file in files:
        file.seek(0)
    for column, order, lcp in bwt.iter_sorted_suffixes(
        len(columns), np.array(groups), *files
    ):
        suffixes = [
            [groups[row] + 1, *columns[column:, row].tolist(), 0] for row in order
        ]
        assert sorted(order) == list(range(len(texts))) and suffixes == sorted(suffixes)
        prefixes = [
            os.path.commonprefix([a[: a.index(0)], b])
            for a, b in zip(suffixes, suffixes[1:], strict=False)
        ]
        assert lcp.tolist() == [0, *[max(len(prefix) - 1, 0) for prefix in prefixes]]


def test_remove_repeats_matches_brute_force_on_edge_cases(spark):
    other_passage = generate_text(2, 200)
    rows = with_edge_case_rows(
        [
            generate_text(3, 100),
            generate_text(4, 20),
            f"<{PASSAGE[:400]}>",
            f"{generate_text(5, 12_000)}[{PASSAGE[:400]}]",
            f"({PASSAGE[500:899]})",
            f"[{PASSAGE[500:899]}]",
            *[other_passage[:300], other_passage[300:600], other_passage[:600]],
            f"{generate_text(6, 90)}|{generate_text(6, 90)}",
            *["z" * 400, "y" * 401, "héhé " * 3000 + generate_text(7, 70)],
            *[
                replace_random_words(generate_text(8, 500), seed, 5)
                for seed in range(8)
            ],
        ]
    )
    assert_same_rows(remove_repeats(table(spark, rows)), expected_rows(rows, 400))


@pytest.mark.parametrize(("length", "group_limit"), [(13, 8192), (13, 4), (1, 8192)])
def test_dense_repeats_match_brute_force_for_any_group_size(
    spark, large_data_plans, length, group_limit
):
    rows = [(seed, generate_text(seed % 70, seed % 70, "a b")) for seed in range(80)]
    assert_same_rows(
        remove_repeats(table(spark, rows), length, group_limit),
        expected_rows(rows, length),
    )


def test_skewed_duplicates_match_brute_force_and_span_partitions(
    spark, large_data_plans
):
    duplicates = [
        (1, PASSAGE),
        (None, None),
        (2, "short"),
        (None, generate_text(9, 200)[:400]),
    ] * 30
    rows = [
        *duplicates,
        (3, f"<{PASSAGE[100:600]}>"),
        (4, generate_text(10, 100)),
        *[(5, generate_text(11, 100))] * 2,
    ]
    result = remove_repeats(table(spark, rows), group_limit=10)
    collected = result.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        spark.createDataFrame([row[:-1] for row in collected], result.schema),
        expected_rows(rows, 400),
    )
    assert len({row.task for row in collected if row.doc_id == 1}) > 1


def test_text_shuffle_is_reused(spark, large_data_plans, sample_dir):
    result = remove_repeats(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    result.collect()
    assert re.search(r"ReusedExchange .*\nOutput .*text#", get_physical_plan(result))


def test_periodic_text_has_few_fragments():
    assert (
        len(
            compute_fragments(
                pa.array(["x" * 1_000_000, "word " * 200_000]), 400
            ).flatten()
        )
        < 10
    )


def test_drop_repeats_preserves_valid_utf8_and_drops_fully_repeated_documents(spark):
    rows = [
        (1, f"aé{PASSAGE}éb"),
        (2, f"cũ{PASSAGE}èd"),
        (3, PASSAGE),
        (4, None),
        (5, ""),
        (None, "short"),
    ]
    docs = table(spark, rows)
    deduped = drop_repeats(docs)
    assert deduped.columns == docs.columns
    assert collect_sorted(deduped, "doc_id", "text") == [
        (1, "ab"),
        (2, "cd"),
        *rows[3:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(table(spark, [])).count() == 0
