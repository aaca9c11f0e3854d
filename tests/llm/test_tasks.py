import os
import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from tillroll.llm.arrays import MEBIBYTE
from tillroll.llm.tasks import ARROW_BATCH_BYTES_KEY, map_batches


def test_map_batches_limits_arrow_batch_size_for_long_texts(spark):
    texts = (
        spark.newSession()
        .range(0, 400, 1, 1)
        .select(repeat(lit("x"), 100_000).alias("text"))
    )

    def measure(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    row_count, max_bytes = (
        map_batches(texts, measure, "rows long, size long")
        .agg(F.sum("rows"), F.max("size"))
        .first()
    )
    assert row_count == 400 and max_bytes < 4 * MEBIBYTE


def test_map_batches_preserves_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    map_batches(session.range(1), iter, "id long")
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"


def test_worker_releases_memory_after_task_completes(spark):
    def get_rss_bytes(pid):
        return 1024 * int(
            re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[1]
        )

    def allocate_memory(batches):
        blocks = [
            pa.repeat(len(batch), MEBIBYTE // 8)
            for batch in batches
            for _ in range(200)
        ]
        yield pa.record_batch(
            {
                "pid": [os.getpid()],
                "peak": [get_rss_bytes(os.getpid())],
                "blocks": [len(blocks)],
            }
        )

    [task_stats] = map_batches(
        spark.range(0, 1, 1, 1), allocate_memory, "pid long, peak long, blocks long"
    ).collect()
    assert (
        get_rss_bytes(task_stats.pid)
        < task_stats.peak - 0.75 * task_stats.blocks * MEBIBYTE
    )
