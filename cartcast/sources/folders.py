"""Helpers for Hadoop-compatible file systems and scratch space shared by the cluster."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Hadoop URL schemes that have a different name in PyArrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URL."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URL, so that other libraries resolve the path as Spark does."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def arrow_url(url: str) -> str:
    """Convert a Hadoop URL to its PyArrow equivalent."""
    scheme, colon, rest = url.partition(":")
    return _ARROW_SCHEMES.get(scheme, scheme) + colon + rest


def resolve_arrow_path(url: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified URL, for use inside a task."""
    return FileSystem.from_uri(arrow_url(url))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string; a Py4J call per name is many times slower.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def list_folder_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the sorted numeric suffixes of a folder's ``<prefix>-<number>`` entries."""
    matches = (
        re.fullmatch(rf"{prefix}-(\d+)", name) for name in list_names(spark, folder)
    )
    return sorted(int(match[1]) for match in matches if match)


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, folder: str, text: str) -> None:
    """Overwrite a folder with a single file containing a short string."""
    spark.range(1, numPartitions=1).select(lit(text)).write.mode("overwrite").text(
        folder
    )


def write_new_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by renaming a temporary file, without running a Spark job."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}"
    )
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"Could not finish writing {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a short text file, or a folder written by :func:`write_text`."""
    return spark.read.text(path, wholetext=True).first().value.removesuffix("\n")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has the ``_SUCCESS`` marker, which Spark writes last."""
    return exists(spark, f"{folder}/_SUCCESS")


class FolderTracker:
    """Tracks the folders a writer created in this run, so that it can only delete those."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def add(self, folder: str) -> None:
        """Track a folder newly created by the writer."""
        self._made.add(folder)

    def remove(self, spark: SparkSession, folders: Iterable[str]) -> None:
        """Delete the given folders, skipping any that are not tracked."""
        for folder in self._made.intersection(folders):
            file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)
            self._made.remove(folder)


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if none is set.

    On a cluster it must be set in ``spark.checkpoint.dir``. Only a local session falls back to a
    temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
            )
        folder = tempfile.mkdtemp(prefix="cartcast-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder in the shared one, deleted when its scope or the application ends."""
    folder = f"{ensure_shared_folder(spark)}/cartcast-{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders created inside the block."""
    created_folders: list[str] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so it is computed only once.

    The table survives executor loss and gives the planner its actual size for join selection.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'table')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
