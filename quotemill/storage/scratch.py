"""Scratch space in the shared folder named by `spark.checkpoint.dir`, which outlives any executor."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from quotemill.storage import folders

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared scratch directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="quotemill-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root


def unique_name(prefix: str) -> str:
    """Generate a directory or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def new_path(spark: SparkSession, name: str) -> str:
    """Return an output path inside a new scratch directory that is deleted on process exit."""
    scratch_dir = folders.join(get_shared_root(spark), unique_name("quotemill"))
    fs, hadoop_path = folders.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)

    @atexit.register
    def remove_scratch_dir() -> None:
        with suppress(Py4JError, OSError):
            fs.delete(hadoop_path, True)

    return folders.join(scratch_dir, name)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared scratch storage, truncating its lineage."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as temporary Parquet, which unlike a checkpoint is compressed and has a known size."""
    path = new_path(frame.sparkSession, "rows")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed from lineage."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
