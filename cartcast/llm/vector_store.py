"""Persist a vector index to a folder so that later jobs can search it without retraining.

The folder contains one segment of indexed rows per batch, plus the router's weights in
``router.json``; an index without that file is incomplete. Rows are stored by partition, so a
search reads only the partitions it probes.
"""

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cartcast.llm.router import Router, RobustScaler
from cartcast.llm.segments import Segment, add_segment, read_segments
from cartcast.llm.vector_search import VectorIndex, place_vectors
from cartcast.operators.relational import union_all
from cartcast.sources.folders import exists, read_text, scratch_scope, write_new_file


def _serialize_router(router: Router) -> dict:
    (centre, spread), *layers = router
    return {
        "centre": centre.tolist(),
        "spread": spread,
        "layers": [layer.tolist() for layer in layers],
    }


def _deserialize_router(record: dict) -> Router:
    scaler = RobustScaler(np.array(record["centre"]), record["spread"])
    return Router(scaler, *(np.array(layer, np.float32) for layer in record["layers"]))


def _append_index_segment(index: VectorIndex, folder: str, batch_id: str) -> None:
    add_segment(
        Segment(batch_id, index.rows, index.sizes.tolist()), folder, "partition"
    )


def _load_router(spark: SparkSession, folder: str) -> Router | None:
    if not exists(spark, f"{folder}/router.json"):
        raise FileNotFoundError(f"{folder} holds no finished vector index")
    record = json.loads(read_text(spark, f"{folder}/router.json"))
    return record and _deserialize_router(record)


def write_vector_index(index: VectorIndex, folder: str, batch_id: str = "") -> None:
    """Write an index, even if empty. Raise ``FileExistsError`` if the folder has any segments."""
    spark = index.rows.sparkSession
    if read_segments(spark, folder):
        raise FileExistsError(f"{folder} already holds the rows of an index")
    _append_index_segment(index, folder, batch_id)
    record = index.router and _serialize_router(index.router)
    write_new_file(spark, f"{folder}/router.json", json.dumps(record))


def add_vectors(embeddings: DataFrame, folder: str, batch_id: str) -> bool:
    """Append a batch unless ``batch_id`` is already in the index, and return whether it was added.

    The router is not retrained, so existing rows are not read. Rows that are invalid or do not
    match the index's dimension are dropped. Raises ``ValueError`` if the index was built empty.
    """
    spark = embeddings.sparkSession
    if (router := _load_router(spark, folder)) is None:
        raise ValueError(
            f"The index in {folder} has no partitions, as it was built from no rows"
        )
    if any(segment.batch == batch_id for segment in read_segments(spark, folder)):
        return False
    with scratch_scope(spark):
        _append_index_segment(place_vectors(embeddings, router), folder, batch_id)
    return True


def open_vector_index(spark: SparkSession, folder: str) -> VectorIndex:
    """Load a stored index with all its batches. Query routing is the same as when it was built."""
    router = _load_router(spark, folder)
    segments = read_segments(spark, folder)
    sizes = sum(np.array(segment.totals, np.int64) for segment in segments)
    return VectorIndex(union_all(segment.rows for segment in segments), router, sizes)
