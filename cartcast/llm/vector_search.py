"""Approximate nearest neighbours by learned partitions (Dong, Indyk, Razenshteyn, Wagner, 2020).

The k-NN graph of a bounded sample is split into balanced partitions, and a small neural network is
trained to predict them. It then assigns every row to one partition and routes each query to the
most probable ones, whose rows are ranked by exact distance. The number of probes needed depends on
the data, so it is calibrated against brute-force search unless specified.

A task compares at most about ``CELL_ROWS`` rows with as many queries. A partition that exceeds
either limit, or is heavily skewed, is split into cells by hash salting.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from cartcast.llm.graph_partition import partition_graph, edge_cut_fraction
from cartcast.llm.router import Router, RobustScaler, fit_router
from cartcast.llm.tables import bounded_sample, checkpoint_frame
from cartcast.llm.vectors import Vectors, nearest, filter_valid_vectors
from cartcast.llm.word_arrays import counts_to_offsets
from cartcast.operators.relational import first_per_group, top_per_group
from cartcast.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

NEIGHBOURS = 10
TARGET_RECALL = 0.95
MAX_SAMPLE_ROWS = 16_384
MAX_RECALL_QUERIES = 256
CELL_ROWS = 8_192

_HOT_FACTOR = 2
_GRAPH_DEGREE = 10
_MIN_SAMPLES_PER_PARTITION = 24
_GRAPH_ROWS_PER_TASK = 2_048
_HIT_SCHEMA = "query_id long, vec_id long, score double, partition int"


class VectorIndex(NamedTuple):
    """The valid ``rows`` with their ``partition``, the ``router`` and the partition ``sizes``.

    An index built from empty input has no router.
    """

    rows: DataFrame
    router: Router | None
    sizes: np.ndarray


def _build_knn_graph(spark: SparkSession, points: np.ndarray) -> np.ndarray:
    """Return the indices of each sample point's nearest neighbours, including the point itself."""
    broadcast_points = spark.sparkContext.broadcast(points)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = Vectors(np.arange(len(broadcast_points.value)), broadcast_points.value)
        for batch in batches:
            queries = sample.take(batch["id"].to_numpy())
            hits = nearest(queries, sample, _GRAPH_DEGREE + 1, exclude_own=False)
            yield pa.record_batch(
                {"id": queries.ids[hits.queries], "neighbour": hits.candidates}
            )

    point_ids = spark.range(
        len(points), numPartitions=math.ceil(len(points) / _GRAPH_ROWS_PER_TASK)
    )
    edges = (
        point_ids.mapInArrow(find_edges, "id long, neighbour long")
        .toArrow()
        .sort_by("id")
    )
    return edges["neighbour"].to_numpy().reshape(len(points), -1)


def _fit_router(spark: SparkSession, points: np.ndarray, row_count: int) -> Router:
    """Fit a router with about ``sqrt(row_count)`` partitions, limited by the sample size."""
    target_partitions = min(
        math.sqrt(2 * row_count), len(points) / _MIN_SAMPLES_PER_PARTITION
    )
    depth = max(0, math.floor(math.log2(target_partitions)))
    neighbours = _build_knn_graph(spark, points)
    edges = np.stack(
        [np.arange(len(points)).repeat(neighbours.shape[1]), neighbours.ravel()]
    )
    labels = partition_graph(RobustScaler.of(points).apply(points), edges, depth)
    logger.info(
        "%d partitions cut %.2f of the graph's edges",
        2**depth,
        edge_cut_fraction(labels, edges),
    )
    return fit_router(points, labels, neighbours)


def _partition_sizes(df: DataFrame, num_partitions: int) -> np.ndarray:
    counts = df.groupBy("partition").count().toArrow()
    sizes = np.zeros(num_partitions, np.int64)
    sizes[counts["partition"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def _score_partitions(router: Router, embeddings: pa.Array) -> np.ndarray:
    return router.scores(embeddings.flatten().to_numpy().reshape(-1, router.dimension))


def build_vector_index(
    embeddings: DataFrame, max_sample: int = MAX_SAMPLE_ROWS
) -> VectorIndex:
    """Learn partitions from at most ``max_sample`` rows and assign every valid row to one.

    Rows are dropped if ``vec_id`` is null, or if ``embedding`` is null, is all zeros, has a null or
    non-finite component, or does not have the most common dimension.
    """
    dim_counts = (
        filter_valid_vectors(embeddings)
        .groupBy(size("embedding").alias("dimension"))
        .count()
    )
    dimension, row_count = dim_counts.orderBy(desc("count"), "dimension").first() or (
        0,
        0,
    )
    vectors = filter_valid_vectors(embeddings, dimension)
    if not row_count:
        return VectorIndex(
            vectors.withColumn("partition", lit(0)), None, np.zeros(0, np.int64)
        )

    sample = bounded_sample(vectors, max_sample, vectors.columns, row_count).toArrow()
    points = Vectors.of(
        sample if sample.num_rows else vectors.limit(1).toArrow()
    ).values
    router = _fit_router(embeddings.sparkSession, np.unique(points, axis=0), row_count)
    return place_vectors(embeddings, router)


def place_vectors(embeddings: DataFrame, router: Router) -> VectorIndex:
    """Index each valid vector of the router's dimension under its most probable partition."""
    vectors = filter_valid_vectors(embeddings, router.dimension)

    @arrow_udf("int")
    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            _score_partitions(router, embeddings).argmax(axis=1), pa.int32()
        )

    indexed_rows = checkpoint_frame(
        vectors.withColumn("partition", assign_partition("embedding"))
    )
    return VectorIndex(
        indexed_rows, router, _partition_sizes(indexed_rows, router.partitions)
    )


def _search_batch(
    queries: Vectors, batch: pa.Table | pa.RecordBatch, k: int, exclude_own: bool
) -> pa.RecordBatch:
    candidates = Vectors.of(batch)
    hits = nearest(queries, candidates, k, exclude_own)
    return pa.record_batch(
        {
            "query_id": queries.ids[hits.queries],
            "vec_id": candidates.ids[hits.candidates],
            "score": hits.distances,
            "partition": batch["partition"].to_numpy()[hits.candidates],
        }
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_per_group(hits, ["query_id"], ["score", "vec_id"], k, "rank")


def _deduplicate_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    valid_queries = filter_valid_vectors(queries, index.router.dimension)
    return first_per_group(valid_queries, ["vec_id"], ["embedding"])


def recall_by_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    exclude_own: bool = True,
    max_queries: int = MAX_RECALL_QUERIES,
) -> np.ndarray:
    """Measure recall@k when probing 1, 2, ... partitions.

    The ground truth comes from comparing at most ``max_queries`` queries with every row in a single
    scan. Recall is 1 if there are no neighbours to find.
    """
    if index.router is None:
        return np.ones(1)
    sample_table = bounded_sample(
        _deduplicate_queries(index, queries), max_queries, ["vec_id"]
    ).toArrow()
    if not sample_table.num_rows:
        return np.ones(index.router.partitions)
    sample = Vectors.of(sample_table.sort_by("vec_id"))

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_search_batch(sample, batch, k, exclude_own) for batch in batches)

    ground_truth = _top_k_hits(
        index.rows.mapInArrow(search_exact, _HIT_SCHEMA), k
    ).toArrow()
    probe_ranks = np.argsort(
        -index.router.scores(sample.values), kind="stable"
    ).argsort()
    query_idx = np.searchsorted(sample.ids, ground_truth["query_id"].to_numpy())
    hit_counts = np.bincount(
        probe_ranks[query_idx, ground_truth["partition"].to_numpy()],
        minlength=probe_ranks.shape[1],
    )
    return (
        np.cumsum(hit_counts) / hit_counts.sum()
        if ground_truth.num_rows
        else np.ones(len(hit_counts))
    )


def _route_queries(
    index: VectorIndex, queries: DataFrame, probes: int, k: int
) -> DataFrame:
    """Route each query to its top ``probes`` partitions, adding more until they exceed k rows."""
    router, sizes = index.router, index.sizes

    @arrow_udf("array<int>")
    def route(embeddings: pa.Array) -> pa.Array:
        order = np.argsort(
            -_score_partitions(router, embeddings), kind="stable"
        ).astype(np.int32)
        rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
        is_probed = ((np.arange(len(sizes)) < probes) | (rows_before <= k)) & (
            sizes[order] > 0
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(is_probed.sum(axis=1)), order[is_probed]
        )

    unique_queries = _deduplicate_queries(index, queries)
    return checkpoint_frame(unique_queries.withColumn("partitions", route("embedding")))


def _cell_count(sizes: np.ndarray, cell_rows: int) -> Column:
    """Return the cell count per partition, capping a hot one's cells at the mean non-empty size."""
    mean_size = max(sizes.sum(), 1) / max(np.count_nonzero(sizes), 1)
    cell_limits = np.where(
        sizes > _HOT_FACTOR * mean_size, min(mean_size, cell_rows), cell_rows
    )
    return lit(np.maximum(1, np.ceil(sizes / cell_limits)).astype(np.int32))[
        col("partition")
    ]


def _salt_and_replicate(
    df: DataFrame, salt_spec: tuple[str, Column], replica_spec: tuple[str, Column]
) -> DataFrame:
    """Salt one side's rows into cells and replicate them for each cell of the other side."""
    (salt_column, num_salts), (replica_column, num_replicas) = salt_spec, replica_spec
    salt = pmod(xxhash64("vec_id", "embedding"), num_salts).cast("int")
    replica_id = explode(sequence(lit(0), num_replicas - 1))
    return df.select("*", salt.alias(salt_column), replica_id.alias(replica_column))


def search_vectors(
    index: VectorIndex,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    probes: int | None = None,
    target_recall: float = TARGET_RECALL,
    exclude_own: bool = True,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Find each query's approximate k-NN: ``query_id``, ``rank``, ``vec_id``, distance ``score``.

    ``probes`` defaults to the smallest count whose measured recall reaches ``target_recall``. A
    query returns fewer than k rows only if the index has no more. Ties go to the smaller
    ``vec_id``. Queries are validated like indexed rows and deduplicated by id, keeping the
    lexicographically smallest vector. Duplicate indexed rows are returned as separate hits.
    ``exclude_own`` skips all rows with the query's id.
    """
    output_schema = "query_id long, rank int, vec_id long, score double"
    if index.router is None:
        return create_empty_df(queries.sparkSession, output_schema)
    if probes is None:
        recalls = recall_by_probes(index, queries, k, exclude_own)
        probes = int(np.argmax(recalls >= target_recall)) + 1
        logger.info(
            "Recall with %d of %d probed: %.3f",
            probes,
            len(recalls),
            recalls[probes - 1],
        )

    routed = _route_queries(index, queries, probes, k)
    query_probes = routed.select(
        "vec_id", "embedding", explode("partitions").alias("partition")
    )
    row_cells = "row_cell", _cell_count(index.sizes, cell_rows)
    query_counts = _partition_sizes(query_probes, len(index.sizes))
    query_cells = "query_cell", _cell_count(query_counts, cell_rows)
    candidates = index.rows.filter(
        col("partition").isin(np.flatnonzero(query_counts).tolist())
    )

    def rerank(cell: pa.Table) -> pa.Table:
        is_query = cell["is_query"].to_numpy()
        if is_query.all() or not is_query.any():
            return pa.table({})
        query_vectors = Vectors.of(cell.filter(is_query))
        return pa.table(
            _search_batch(query_vectors, cell.filter(~is_query), k, exclude_own)
        )

    cells = (
        _salt_and_replicate(candidates, row_cells, query_cells)
        .withColumn("is_query", lit(False))
        .unionByName(
            _salt_and_replicate(query_probes, query_cells, row_cells).withColumn(
                "is_query", lit(True)
            )
        )
    )
    hits = cells.groupBy("partition", "row_cell", "query_cell").applyInArrow(
        rerank, _HIT_SCHEMA
    )
    return _top_k_hits(hits, k).select("query_id", "rank", "vec_id", "score")
