"""Task-side file I/O for formats that Spark has no writer for.

Tasks access the files through Arrow filesystems: a mounted directory, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from quotemill.llm.kernels import limit_arrow_batch_size
from quotemill.session import get_shuffle_partitions
from quotemill.storage import folders

# Takes a partition's batches and a factory for unique paths; yields each file's path and its content counts.
FileWriter = Callable[
    [Iterator[pa.RecordBatch], Callable[[], str]], Iterator[tuple[str, list[int]]]
]


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def open_input(path: str) -> pa.NativeFile:
    """Open a fully qualified path for random access. Local files are memory-mapped."""
    filesystem, location = _resolve_filesystem(path)
    return filesystem.open_input_file(location)


def open_output(path: str) -> pa.NativeFile:
    """Create a file at a fully qualified path and return its output stream."""
    filesystem, location = _resolve_filesystem(path)
    return filesystem.open_output_stream(location, compression=None, buffer_size=2**20)


def repartition_files(files: DataFrame) -> DataFrame:
    """Distribute a file listing across tasks by `path`. The rows are small, but each is expensive to process."""
    return files.repartitionByRange(
        get_shuffle_partitions(files.sparkSession), xxhash64("path")
    )


@contextmanager
def publishing_files(
    rows: DataFrame, write: FileWriter, path: str, suffix: str
) -> Iterator[tuple[str, dict[str, list[int]]]]:
    """Write files from each partition and publish them as the new directory `path` if the `with` block succeeds.

    Yields the staging directory and a mapping of file names to counts, in row order. Each task attempt writes to
    unique paths and only files reported by the attempts Spark accepts are committed, so failed or retried tasks
    leave no orphan files.
    """
    spark = rows.sparkSession
    limit_arrow_batch_size(spark)
    path = folders.qualify_path(spark, path)
    with folders.publishing(spark, path) as staging_dir, folders.staging(
        spark, path
    ) as attempts_dir:
        folders.create(spark, attempts_dir)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file, counts in write(
                batches, lambda: f"{attempts_dir}/{uuid.uuid4().hex}"
            ):
                yield pa.record_batch(
                    {"file": [file], "counts": pa.array([counts], pa.list_(pa.int64()))}
                )

        committed_files = {}
        for index, (file, counts) in enumerate(
            rows.mapInArrow(
                write_partition, "file string, counts array<long>"
            ).collect()
        ):
            name = f"part-{index:07d}{suffix}"
            folders.rename(spark, file, folders.join(staging_dir, name))
            committed_files[name] = counts
        yield staging_dir, committed_files
