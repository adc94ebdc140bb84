"""File system utilities and atomic output publishing for any Hadoop-compatible path.

Output is written to a sibling staging directory and renamed into place, so a published directory is always complete.
Replaced output is never deleted. It is archived under a hidden name for retention policies to expire.
"""

import gzip
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_BACKUP_SUFFIX = ".outgoing"
_GZIP_SUFFIX = ".gz"


def join(path: str, *names: str) -> str:
    """Join path components with `/`, which works for both local paths and URIs."""
    return posixpath.join(path, *names)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI, matching how Spark reports scanned files."""
    _, hadoop_path = resolve_hadoop_path(spark, qualify_path(spark, path))
    return hadoop_path.toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob pattern, or an empty list if the directory does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, join(path, pattern))
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def iter_data_files(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Lazily yield the non-empty files that Spark would read from a path or glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)

    def walk(status) -> Iterator[str]:
        if status.isDirectory():
            entries = fs.listStatusIterator(status.getPath())
            while entries.hasNext():
                if (
                    not (entry := entries.next())
                    .getPath()
                    .getName()
                    .startswith(("_", "."))
                ):
                    yield from walk(entry)
        elif status.getLen():
            yield status.getPath().toString()

    for match in fs.globStatus(hadoop_path) or []:
        yield from walk(match)


def read_first_bytes(spark: SparkSession, path: str, length: int) -> bytes:
    """Read the first `length` bytes of a file, decompressing it if its name ends in `.gz`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        if not path.endswith(_GZIP_SUFFIX):
            return bytes(stream.readNBytes(length))
        with closing(
            getattr(spark._jvm, "java.util.zip.GZIPInputStream")(stream)
        ) as gzip_stream:
            return bytes(gzip_stream.readNBytes(length))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, gzip-compressed if its name ends in `.gz`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(
            gzip.compress(text.encode(), mtime=0)
            if path.endswith(_GZIP_SUFFIX)
            else text.encode()
        )


def move_files(spark: SparkSession, source: str, target: str, prefix: str) -> None:
    """Move data files from `source` to `target`, preserving subdirectories and prepending `prefix` to file names."""
    source = qualify_path(spark, source)
    for file in list(iter_data_files(spark, source)):
        subdir, name = posixpath.split(file.removeprefix(source + "/"))
        rename(spark, file, join(target, subdir, prefix + name))


def _new_hidden_sibling_path(path: str, label: str) -> str:
    """Return a unique hidden sibling of `path` that Spark readers ignore."""
    parent, name = posixpath.split(path.rstrip("/"))
    return join(parent, f".{name}.{label}-{uuid.uuid4().hex[:12]}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to a path that does not exist yet."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not rename {source} to {target}")


def _get_backup_path(path: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return join(parent, f".{name}{_BACKUP_SUFFIX}")


def _recover_swap(spark: SparkSession, path: str) -> None:
    """Archive any backup of `path` if the new version is in place; otherwise restore it."""
    if exists(spark, _get_backup_path(path)):
        rename(
            spark,
            _get_backup_path(path),
            _new_hidden_sibling_path(path, "replaced") if exists(spark, path) else path,
        )


def recover_swaps(spark: SparkSession, parent: str) -> None:
    """Restore entries under `parent` whose swap was interrupted between its two renames."""
    for name in list_names(spark, parent, f".*{_BACKUP_SUFFIX}"):
        _recover_swap(spark, join(parent, name[1:].removesuffix(_BACKUP_SUFFIX)))


def swap_in(spark: SparkSession, staged: str, path: str) -> None:
    """Rename a staged directory to `path`, backing up any existing output and rolling back on failure."""
    _recover_swap(spark, path)
    try:
        if exists(spark, path):
            rename(spark, path, _get_backup_path(path))
        rename(spark, staged, path)
    finally:
        _recover_swap(spark, path)


@contextmanager
def staging(spark: SparkSession, beside: str) -> Iterator[str]:
    """Yield a unique hidden staging path, and delete anything left there on exit."""
    staging_dir = _new_hidden_sibling_path(beside, "staged")
    try:
        yield staging_dir
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_dir)
        fs.delete(hadoop_path, True)


def require_writable(spark: SparkSession, path: str, replace: bool = False) -> None:
    """Raise if `path` exists, unless `replace` is set and it is an empty directory or has a `_SUCCESS` marker."""
    if not exists(spark, path):
        return
    if not replace:
        raise FileExistsError(f"{path} exists already")
    if not exists(spark, join(path, _SUCCESS_MARKER)) and (
        is_file(spark, path) or list_names(spark, path)
    ):
        raise FileExistsError(
            f"{path} is not an earlier output and will not be replaced"
        )


@contextmanager
def publishing(spark: SparkSession, path: str, replace: bool = False) -> Iterator[str]:
    """Yield a staging path, and commit it to `path` if the block succeeds."""
    _recover_swap(spark, path)
    require_writable(spark, path, replace)
    with staging(spark, path) as staging_dir:
        yield staging_dir
        fs, marker_path = resolve_hadoop_path(spark, join(staging_dir, _SUCCESS_MARKER))
        fs.createNewFile(marker_path)
        (swap_in if replace else rename)(spark, staging_dir, path)
