"""Scratch storage for intermediate results, kept in a shared directory so that they survive executor loss."""

import logging
import tempfile

from pyspark.sql import DataFrame, SparkSession

from tillroll.runtime import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillroll-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory for the output of one run."""
    path = files.join(get_shared_folder(spark), "tillroll", files.unique_name(prefix))
    log.info("Output of %s goes to %s", prefix, path)
    return path


def write_and_reload(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back. Unlike a checkpoint, it is compact and columnar."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that later actions see the same rows and partitions."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
