"""Vector validation and exact Euclidean k-NN search between two bounded sets of vectors."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, size

# Maximum number of pairwise distances a task holds in memory at once.
_PAIRS_PER_BATCH = 1 << 21

# Well above the relative rounding error of a squared distance computed from dot products.
_ROUNDING_TOLERANCE = 1e-10


def filter_valid_vectors(
    embeddings: DataFrame, dimension: int | None = None
) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with a non-null id and a valid vector.

    A vector is invalid if it is null, is all zeros, has a null or non-finite component, or does
    not match ``dimension`` when one is given.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    if dimension is not None:
        is_valid &= size(vector) == dimension
    return embeddings.select(col("vec_id").cast("long"), vector).filter(is_valid)


class Vectors(NamedTuple):
    """Vector ``ids`` and their ``values`` as a float64 matrix."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> Self:
        """Build from a non-empty batch of :func:`filter_valid_vectors` output."""
        values = pc.list_flatten(batch["embedding"]).to_numpy().astype(np.float64)
        return cls(batch["vec_id"].to_numpy(), values.reshape(batch.num_rows, -1))

    def take(self, indices: np.ndarray | slice) -> Self:
        """Return the vectors at the given row indices."""
        return self._replace(ids=self.ids[indices], values=self.values[indices])


class Neighbours(NamedTuple):
    """Query and candidate row indices with their distances, sorted by query and then distance."""

    queries: np.ndarray
    candidates: np.ndarray
    distances: np.ndarray


def _prune_duplicate_candidates(candidates: Vectors, k: int) -> np.ndarray:
    """Return row indices that can rank in a top k: the k + 1 smallest ids per distinct vector."""
    values = np.ascontiguousarray(candidates.values)
    _, groups = np.unique(
        values.view(f"V{values[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort([candidates.ids, groups])
    groups, ids = groups[order], candidates.ids[order]
    id_ranks = np.cumsum(np.append(True, ids[1:] != ids[:-1]))
    return order[id_ranks - id_ranks[np.searchsorted(groups, groups)] <= k]


def _shortlist_mask(
    queries: Vectors, candidates: Vectors, k: int, exclude_own: bool
) -> np.ndarray:
    """Return a mask of the pairs that may be in each query's top k, using one matrix product."""
    is_eligible = np.ones((len(queries.ids), len(candidates.ids)), bool)
    if exclude_own:
        is_eligible = queries.ids[:, None] != candidates.ids
    if len(candidates.ids) <= k:
        return is_eligible
    sq_norms = np.add.outer(
        *(np.square(vectors.values).sum(axis=1) for vectors in (queries, candidates))
    )
    sq_dists = sq_norms - 2 * queries.values @ candidates.values.T
    tolerance = _ROUNDING_TOLERANCE * sq_norms
    cutoffs = np.partition(np.where(is_eligible, sq_dists + tolerance, np.inf), k - 1)[
        :, k - 1 : k
    ]
    return is_eligible & ~(sq_dists - tolerance > cutoffs)


def _distances(queries: Vectors, candidates: Vectors, pairs: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        pairs, 1 + pairs.shape[1] * queries.values.shape[1] // _PAIRS_PER_BATCH, 1
    )
    diffs = (
        queries.values[query_idx] - candidates.values[cand_idx]
        for query_idx, cand_idx in batches
    )
    return np.sqrt(np.concatenate([np.square(diff).sum(axis=1) for diff in diffs]))


def _nearest_in_batches(
    queries: Vectors, candidates: Vectors, k: int, exclude_own: bool
) -> Iterator[Neighbours]:
    retained_idx = _prune_duplicate_candidates(candidates, k)
    candidates = candidates.take(retained_idx)
    batch_size = max(1, _PAIRS_PER_BATCH // len(retained_idx))
    for start in range(0, len(queries.ids), batch_size):
        batch = queries.take(slice(start, start + batch_size))
        query_idx, cand_idx = pairs = np.stack(
            np.nonzero(_shortlist_mask(batch, candidates, k, exclude_own))
        )
        distances = _distances(batch, candidates, pairs)
        order = np.lexsort([candidates.ids[cand_idx], distances, query_idx])
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        yield Neighbours(
            start + query_idx[top_k], retained_idx[cand_idx[top_k]], distances[top_k]
        )


def nearest(
    queries: Vectors, candidates: Vectors, k: int, exclude_own: bool = True
) -> Neighbours:
    """Find each query's k nearest candidates by exact distance, breaking ties by smallest id.

    With ``exclude_own``, candidates that share the query's id are skipped.
    """
    batch_results = _nearest_in_batches(queries, candidates, k, exclude_own)
    return Neighbours(*map(np.concatenate, zip(*batch_results)))
