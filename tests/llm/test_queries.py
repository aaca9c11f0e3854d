"""Tests for the LLM corpus queries, run against the sample corpus."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import assert_same_rows, generate_text, table
from tests.llm.test_licenses import brute_force_license_scan
from tests.llm.test_packing import validated_sequence_lengths
from tests.llm.test_repeats import PASSAGE, expected_rows
from tests.llm.test_tokens import library
from tests.support import get_physical_plan, sample_data_dir, collect_sorted
from tillroll.llm import queries, queries_sql


def documents(data_dir, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/documents.parquet")
        .select(columns)
        .to_pylist()
    ]


@pytest.fixture(scope="module")
def texts(sample_dir):
    return documents(sample_dir, "doc_id", "text")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
    ],
    ids=["contamination", "near duplicates", "urls"],
)
def test_queries_match_reference_sql(spark, query, sql):
    data_dir = sample_data_dir("sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = query(spark, data_dir)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_license_scan_matches_brute_force(spark, sample_dir, texts):
    def summarize_licenses(text):
        word_count, mentions, notices = brute_force_license_scan(text)
        positions = [position for position, _ in mentions]
        mentioned = {label for _, label in mentions}
        labels = [
            ",".join(sorted(found))
            for found in (mentioned, mentioned | {label for _, label, _ in notices})
        ]
        score = max((containment for _, _, containment in notices), default=0.0)
        return (
            word_count,
            len(positions),
            min(positions, default=None),
            max(positions, default=None),
            *labels,
            score,
        )

    assert_same_rows(
        queries.license_scan(spark, sample_dir),
        [(doc_id, *summarize_licenses(text)) for doc_id, text in texts],
    )


def test_token_counts_and_packed_sequences(spark, sample_dir, texts):
    counts = {
        doc_id: len(library(queries.TOKENIZER_FILE)(text)) for doc_id, text in texts
    }
    expected = [
        (doc_id, len(text.encode()), counts[doc_id], counts[doc_id] > 512)
        for doc_id, text in texts
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)
    sequence_lengths = validated_sequence_lengths(
        queries.packed_sequences(spark, sample_dir).collect(), 1024
    )
    assert (
        sum(sequence_lengths.values())
        == sum(counts.values()) + len(texts)
        > 0.98 * 1024 * len(sequence_lengths)
    )


def test_shard_manifest(spark, sample_dir, texts):
    manifest = queries.stratified_shards(spark, sample_dir)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts
    ]
    assert_same_rows(manifest.drop("shard", "slot", "source"), expected)
    sizes = Counter(shard for (shard,) in collect_sorted(manifest, "shard"))
    assert (
        sorted(sizes) == list(range(24))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert "Python" not in get_physical_plan(manifest)


def remove_spans(text, spans):
    removed = {offset for start, end in spans for offset in range(start, end)}
    byte_ranges = pairwise(accumulate((len(char.encode()) for char in text), initial=0))
    return "".join(
        char
        for char, bounds in zip(text, byte_ranges, strict=True)
        if removed.isdisjoint(range(*bounds))
    )


def test_repeated_passages_matches_brute_force(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
            remove_spans(text, spans),
        )
        for (doc_id, size, spans, deduped), (_, text) in zip(
            expected_rows(texts, 400), texts, strict=True
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_repeated_passages_returns_deduplicated_text(spark, tmp_path):
    # Synthetic data: in the first two texts, the repeated span starts and ends inside a multi-byte character.
    unique = generate_text(2, 200)
    short = generate_text(3, 200)[:399]
    size = len(PASSAGE.encode()) + 2
    rows = [f"aé{PASSAGE}éb", f"cũ{PASSAGE}èd", PASSAGE, unique, short, short, None]
    table(spark, list(enumerate(rows))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = queries.repeated_passages(spark, str(tmp_path))
    assert report.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "text",
    ]
    assert_same_rows(
        report.select("doc_id", "n_removed", "text"),
        [
            (0, size, "ab"),
            (1, size, "cd"),
            (2, size - 2, ""),
            (3, 0, unique),
            (4, 0, short),
            (5, 0, short),
            (6, 0, ""),
        ],
    )


def test_language_identification_accuracy_on_held_out_documents(spark):
    data_dir = sample_data_dir("sf0.01")
    labels = dict(documents(data_dir, "doc_id", "lang"))
    rows = queries.language_identification(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct) and sum(
        row.rejected for row in rows
    ) <= 0.02 * len(labels)
