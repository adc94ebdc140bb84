"""SparkSession helpers. Every job also works with a caller-provided session."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def build_session(
    master: str | None = None, conf_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Build a session for the CLI. If `master` is omitted, it comes from the submitted configuration."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Recording the Python call site of every Column operation slows down plan construction.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName("quotemill").config(
        map=defaults | (conf_overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that Spark knows its size and needs no Python worker to read it."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Passing it to `repartition` stops AQE from coalescing partitions that are small but expensive to process.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def scanning_in(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily request at least `tasks` partitions per file scan.

    Spark splits scans by compressed size, so highly compressed files can put too many rows in one task.
    """
    conf_key = "spark.sql.files.minPartitionNum"
    previous_value = spark.conf.get(conf_key, None)
    spark.conf.set(
        conf_key,
        max(tasks, int(previous_value or spark.sparkContext.defaultParallelism)),
    )
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, previous_value)
