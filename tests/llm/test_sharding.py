from collections import Counter

from pyspark.sql.functions import col

from tests.llm.corpus import generate_text, table
from tests.support import collect_sorted
from tillroll.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, text string, source string"
ROWS = [
    *[
        (
            n,
            generate_text(n, 3),
            "hot" if n % 2 else [None, "a", "b", "b", "c"][n // 2 % 5],
        )
        for n in range(700)
    ],
    *[(7, "a third of the rows are this one", "a")] * 350,
    (None, None, None),
    (701, "", "alone"),
    (702, "long " * 100_000, "also alone"),
]


def test_shards_are_balanced_and_stratified_with_contiguous_slots(spark, either_plan):
    assignments = assign_shards(table(spark, ROWS, SCHEMA), 6, "text", "slot").collect()
    assert Counter(
        (row.doc_id, row.text, row.source) for row in assignments
    ) == Counter(ROWS)
    source_counts = Counter(source for _, _, source in ROWS)
    for shard_id in range(6):
        shard_rows = [row for row in assignments if row.shard == shard_id]
        assert len(shard_rows) in (175, 176)
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        shard_source_counts = Counter(row.source for row in shard_rows)
        assert all(
            abs(shard_source_counts[source] - count / 6) < 2
            for source, count in source_counts.items()
        )


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    docs = table(spark, ROWS, SCHEMA)
    assignments = collect_sorted(assign_shards(docs, 6))
    assert assignments == collect_sorted(
        assign_shards(docs.repartition(7, col("text")), 6)
    )
    assert assignments != collect_sorted(assign_shards(docs, 6, seed=1))


def test_written_shards_contain_all_documents_in_slot_order(spark, tmp_path):
    write_shards(table(spark, ROWS[:50], SCHEMA), 2, str(tmp_path / "shards"))
    assert (
        collect_sorted(
            spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text", "source"
        )
        == ROWS[:50]
    )
    assert [
        row.slot
        for row in spark.read.parquet(str(tmp_path / "shards/shard=1")).collect()
    ] == list(range(25))


def test_fewer_rows_than_shards(spark):
    assert collect_sorted(
        assign_shards(table(spark, ROWS[:2], SCHEMA), 24), "shard", "slot"
    ) == [(0, 0), (12, 0)]
    assert assign_shards(table(spark, [], SCHEMA), 24).count() == 0
