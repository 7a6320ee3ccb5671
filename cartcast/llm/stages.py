"""Run corpus stages sequentially, checkpointing each result so an interrupted run can resume.

Each result is stored in a folder named after its stage and a hash of its lineage: the input files
and the stage names so far. Every attempt writes to a new subfolder, which is used only after Spark
marks it complete, so nothing is ever overwritten.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from cartcast.llm.tables import read_corpus_table, write_table
from cartcast.sources.folders import (
    FolderTracker,
    is_complete,
    list_names,
    scratch_folder,
    scratch_scope,
)

logger = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

INPUT_TABLES = ("documents", "labels")


def _fingerprint_files(df: DataFrame) -> str:
    """Hash file metadata to detect added, removed or rewritten files. Reads no data columns."""
    metadata = df.metadataColumn("_metadata")
    file_hash = xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    distinct_hashes = df.select(file_hash.alias("hash")).distinct()
    return str(distinct_hashes.agg(bit_xor("hash")).first()[0])


def _load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed result from ``folder``, computing and writing it first if none exists."""
    for attempt in list_names(spark, folder):
        if is_complete(spark, f"{folder}/{attempt}"):
            logger.info("Reusing %s", folder)
            return spark.read.parquet(f"{folder}/{attempt}")
    logger.info("Computing %s", folder)
    path = f"{folder}/attempt-{uuid.uuid4().hex}"
    with scratch_scope(spark):
        write_table(compute(), path)
    return spark.read.parquet(path)


def run_stages(
    spark: SparkSession,
    input_folder: str,
    stages: Sequence[Stage],
    work_folder: str | None = None,
) -> DataFrame:
    """Apply the stages to the input documents, writing each result as Parquet and reading it back.

    Results in ``work_folder`` are retained, and a later run on the same input files resumes after
    the last completed stage. Stages are identified by name, so rename a stage when its behaviour
    changes. Without a work folder, each result is deleted once the next is written. A stage's
    intermediate tables are always cleaned up when the stage ends.
    """
    if work_folder is None:
        base_folder = scratch_folder(spark, "stages")
        lineage = []
    else:
        base_folder = work_folder
        lineage = [
            _fingerprint_files(read_corpus_table(spark, input_folder, name))
            for name in INPUT_TABLES
        ]

    docs = read_corpus_table(spark, input_folder)
    result_folders = []
    temp_folders = FolderTracker()
    for name, stage in stages:
        lineage.append(name)
        folder = (
            f"{base_folder}/{name}-{sha256(repr(lineage).encode()).hexdigest()[:16]}"
        )
        docs = _load_or_compute(
            spark, folder, partial(stage, spark, docs, input_folder)
        )
        temp_folders.remove(spark, result_folders)
        result_folders.append(folder)
        if work_folder is None:
            temp_folders.add(folder)
    return docs
