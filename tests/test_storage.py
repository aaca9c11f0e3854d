import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tests.support import make_df, get_physical_plan, settings, collect_sorted
from tillroll.operators.joins import Lookup
from tillroll.runtime import scratch
from tillroll.sources import store
from tillroll.sources.store import TableLayout, TableStore


def make_stock_df(spark, **levels):
    return make_df(spark, levels.items(), "code string, level int")


def open_store(spark, path):
    return TableStore(spark, str(path), {"stock": TableLayout(["code"], "code")})


def test_commit_upserts_keyed_tables_and_appends_to_others(spark, tmp_path):
    for levels in ({"a": 1, "b": 1, "c": 1}, {"a": 2, "d": 2}, {"a": 3, "b": 3}):
        open_store(spark, tmp_path).commit(
            stock=make_stock_df(spark, **levels),
            moves=make_stock_df(spark, a=levels["a"]),
        )

    table_store = open_store(spark, tmp_path)
    assert collect_sorted(table_store.read("stock")) == [
        ("a", 3),
        ("b", 3),
        ("c", 1),
        ("d", 2),
    ]
    assert collect_sorted(table_store.read("moves")) == [("a", 1), ("a", 2), ("a", 3)]
    assert collect_sorted(
        table_store.read(
            "stock", Lookup.of_keys(make_stock_df(spark, a=0, c=0), ["code"])
        )
    ) == [("a", 3), ("c", 1)]


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    table_store = open_store(spark, tmp_path)
    table_store.commit(stock=make_stock_df(spark, a=1))
    failing_df = spark.range(1).select(
        raise_error("disk full").cast("int").alias("level")
    )
    with pytest.raises(Exception, match="disk full"):
        table_store.commit(stock=make_stock_df(spark, a=2), moves=failing_df)

    for reader in (table_store, open_store(spark, tmp_path)):
        assert collect_sorted(reader.read("stock")) == [("a", 1)]
        assert not reader.has("moves")


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer = open_store(spark, tmp_path)
    stale_writer = open_store(spark, tmp_path)
    writer.commit(stock=make_stock_df(spark, a=1))
    with pytest.raises(FileExistsError):
        stale_writer.commit(stock=make_stock_df(spark, a=2))
    assert collect_sorted(open_store(spark, tmp_path).read("stock")) == [("a", 1)]


def test_compaction_merges_commits_and_preserves_reader_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_FOLDERS", 2)
    table_store = open_store(spark, tmp_path)
    table_store.commit(stock=make_stock_df(spark, a=1, b=1))
    snapshot_df = table_store.read("stock")
    table_store.commit(stock=make_stock_df(spark, a=2))
    table_store.commit(stock=make_stock_df(spark, c=3))

    current_df = open_store(spark, tmp_path).read("stock")
    assert collect_sorted(current_df) == [("a", 2), ("b", 1), ("c", 3)]
    assert len({Path(file).parent for file in current_df.inputFiles()}) == 1
    assert collect_sorted(snapshot_df) == [("a", 1), ("b", 1)]


def test_compaction_does_not_rewrite_large_base_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_FOLDERS", 2)
    table_store = open_store(spark, tmp_path)
    table_store.commit(
        stock=spark.range(5000).selectExpr("string(id) AS code", "0 AS level")
    )
    base_files = set(table_store.read("stock").inputFiles())
    for level in (1, 2, 3):
        table_store.commit(
            stock=make_stock_df(spark, **{"0": level, str(level): level})
        )

    current_df = table_store.read("stock")
    assert collect_sorted(current_df.filter("level > 0")) == [
        ("0", 3),
        ("1", 1),
        ("2", 2),
        ("3", 3),
    ]
    assert current_df.count() == 5000
    assert base_files < set(current_df.inputFiles())
    assert len({Path(file).parent for file in current_df.inputFiles()}) == 2


def test_large_table_scans_and_joins_only_affected_partitions(spark, tmp_path):
    table_store = open_store(spark, tmp_path)
    with settings(
        spark,
        {
            store.PARTITION_BYTES_SETTING: "2000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        table_store.commit(
            stock=spark.range(20_000).selectExpr("string(id) AS code", "0 AS level")
        )
        table_store.commit(stock=make_stock_df(spark, **{"7": 1, "new": 1}).coalesce(1))
        matched_df = table_store.read(
            "stock",
            Lookup.of_keys(
                make_stock_df(spark, **{"7": 0, "8": 0, "absent": 0}), ["code"]
            ),
        )
        assert collect_sorted(matched_df) == [("7", 1), ("8", 0)]
        assert spark.read.parquet(*matched_df.inputFiles()).count() < 20_000 / 8

        full_df = table_store.read("stock")
        assert dict(full_df.collect()) == {
            **dict.fromkeys(map(str, range(20_000)), 0),
            "7": 1,
            "new": 1,
        }
        shuffle_row_counts = re.findall(
            r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)",
            get_physical_plan(full_df),
        )
        assert 0 < sum(map(float, shuffle_row_counts)) < 20_000 / 8


def test_scratch_paths_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    first = scratch.new_scratch_path(spark, "report")
    second = scratch.new_scratch_path(spark, "report")
    assert first.startswith(checkpoint_dir) and first != second
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
