"""Directory and checkpoint utilities for any file system supported by Spark.

These functions never overwrite data. A directory is complete only once it contains a success
marker. The marker is written last, so this also works on object stores without atomic renames.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"
STAGING_FOLDER = "_unfinished"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def join_path(base_path: str, *parts: str) -> str:
    """Join path components onto a base path."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, set by `spark.checkpoint.dir`.

    In local mode only, falls back to a temporary directory if none is configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="foldwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, logging it so the output can be found."""
    path = join_path(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")
    logging.getLogger(__name__).info("Writing to %s", path)
    return path


def materialize(df: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss.

    With `release_shuffles`, Spark deletes the DataFrame's shuffle files immediately instead of
    waiting for garbage collection.
    """
    get_checkpoint_dir(df.sparkSession)
    if not release_shuffles:
        return df.checkpoint()
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        # The setting is read when a DataFrame is created, so create a new one to pick it up.
        return df.select("*").checkpoint()
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on any machine."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise `FileExistsError` if any of the paths already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"Refusing to overwrite {path}")


def list_names(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Return the sorted names of the directory entries that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to `target`, which must not already exist."""
    require_absent(spark, target)
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def is_finished(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains a success marker."""
    return exists(spark, join_path(path, SUCCESS_MARKER))


def write_once(
    spark: SparkSession, parent_dir: str, name: str, write_fn: Callable[[str], None]
) -> bool:
    """Write the directory `name` with `write_fn` unless it is complete; return whether it wrote.

    This makes a step idempotent and safe to retry after a crash. Partial output from a failed
    attempt is kept for inspection under `_unfinished`, which Spark's readers ignore.
    """
    output_dir = join_path(parent_dir, name)
    if is_finished(spark, output_dir):
        return False
    if exists(spark, output_dir):
        move(
            spark,
            output_dir,
            join_path(parent_dir, STAGING_FOLDER, uuid.uuid4().hex, name),
        )
    write_fn(output_dir)
    fs, marker_path = _get_fs_and_path(spark, join_path(output_dir, SUCCESS_MARKER))
    fs.createNewFile(marker_path)
    return True


@contextmanager
def staging_folder(spark: SparkSession, parent_dir: str) -> Iterator[str]:
    """Yield a unique hidden staging path under `parent_dir` and delete it on exit."""
    staging_dir = join_path(parent_dir, f"_staging-{uuid.uuid4().hex}")
    try:
        yield staging_dir
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, staging_dir)
        fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
