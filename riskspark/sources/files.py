"""Path and small-file utilities for any file system Spark supports: HDFS, object store or local."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Fallback directory per SparkContext, used when no shared directory is configured.
_fallback_dirs = WeakKeyDictionary()


def join(folder: str, *parts: str) -> str:
    """Join path components onto `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that is shared by all executors and survives executor loss.

    On a cluster it must be configured in `spark.checkpoint.dir`. Only a local session falls back
    to a temporary directory, which is reused across calls.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if not shared_dir:
        if sc.master.partition("[")[0] != "local" and not sc.getCheckpointDir():
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        if sc not in _fallback_dirs:
            fallback_dir = sc.getCheckpointDir() or tempfile.mkdtemp(
                prefix="riskspark-"
            )
            _fallback_dirs.setdefault(sc, fallback_dir)
        shared_dir = _fallback_dirs[sc]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for this run under the shared directory."""
    return join(
        get_shared_dir(spark), "riskspark", f"{purpose}-{uuid.uuid4().hex[:12]}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted entry names, excluding those Spark hides; empty if the directory is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def make_dir(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not exist, creating parent directories as needed."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    target_path = _get_filesystem_and_path(spark, target)[1]
    if fs.exists(target_path):
        raise FileExistsError(f"{target} is in the way")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small binary file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify the path with its file system scheme so it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
