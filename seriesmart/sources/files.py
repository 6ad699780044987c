"""Shared scratch space and small metadata files on any file system accessible to Spark."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from seriesmart.session import settings
from seriesmart.sizing import shuffle_partitions

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# When every step materialises its result, Spark doesn't need to retain shuffle files.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

TABLE_CODEC = "zstd"
# For sorted checkpoints: Parquet v2 delta-encodes sequential numbers and sorted strings.
SORTED_PARQUET_OPTIONS = {"compression": TABLE_CODEC, "parquet.writer.version": "v2"}

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local sessions fall back to
    a temporary directory.
    """
    context = spark.sparkContext
    if (
        configured := spark.conf.get(CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return configured.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="seriesmart-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/seriesmart-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame, **options: str) -> DataFrame:
    """Eagerly materialise the rows in the scratch directory so they survive executor loss.

    Parquet gives downstream steps column pruning and accurate size statistics for joins. The
    checkpoint is deleted when the application or the enclosing :func:`scratch_space` exits.
    """
    spark = rows.sparkSession
    scratch = _scratch_dir.get()
    path = f"{scratch}/{uuid.uuid4().hex}" if scratch else new_scratch_path(spark)
    rows.write.options(**options).parquet(path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_narrow_rows(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpointed`, for shuffled rows with only a few key or numeric columns.

    Shuffle partitions are sized for full-width rows, so writing one file each would produce tiny
    files. Coalesce them first, keeping at least one task per core.
    """
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark) // 16
    )
    return checkpointed(rows.coalesce(num_partitions))


@contextmanager
def temporary_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a unique path, by default in the scratch directory, and delete it on exit."""
    path = f"{parent}/{uuid.uuid4().hex}" if parent else new_scratch_path(spark)
    try:
        yield path
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


@contextmanager
def temporary_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`checkpointed`, but delete the copy when the ``with`` block exits."""
    with temporary_folder(rows.sparkSession) as path:
        rows.write.parquet(path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Clean up the block's checkpoints and shuffle files. Results must be written elsewhere."""
    with temporary_folder(spark) as directory, settings(
        spark, SHUFFLE_CLEANUP_SETTINGS
    ):
        token = _scratch_dir.set(directory)
        try:
            yield
        finally:
            _scratch_dir.reset(token)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, creating parent directories as needed. The target must not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(hadoop_path.getParent())
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], hadoop_path
    ):
        raise OSError(f"could not move {source} to {target}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, directory: str) -> list[str]:
    """List the paths of a directory's immediate children, sorted by name."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    return sorted(
        f"{directory}/{status.getPath().getName()}"
        for status in file_system.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path so it resolves identically on every node."""
    return _resolve_hadoop_path(spark, path)[1].toUri().toString()


def write_note(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON marker and a backup, so one copy stays intact if the writer crashes.

    Renaming a temporary file would require atomic renames, which object stores don't provide.
    """
    for file_path in (f"{path}.spare", path):
        file_system, hadoop_path = _resolve_hadoop_path(spark, file_path)
        with closing(file_system.create(hadoop_path, True)) as stream:
            stream.write(json.dumps(content).encode())


def read_json_marker(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON marker written by :func:`write_note`, or return None if it doesn't exist."""

    def read_json(file_path: str) -> dict:
        file_system, hadoop_path = _resolve_hadoop_path(spark, file_path)
        with closing(file_system.open(hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    if not exists(spark, path):
        return None
    try:
        return read_json(path)
    except json.JSONDecodeError:
        return read_json(f"{path}.spare")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)
