"""Distributed passes over a booster's training data, one per level of each tree.

Rows stay on the executors as cached blocks holding one bin code per feature plus each row's label,
key hash and current margin. A pass returns only histograms, whose size is independent of row count.

The blocks are stored in an RDD because training takes about 1,800 passes. A DataFrame would need
query planning for each one, which takes three times as long as a small pass itself.

Transferring a cached block to Python is slower than aggregating it. If the shared folder is mounted
locally, the codes, labels and hashes are therefore written once and memory-mapped on each pass.

For large datasets, bin codes are first dictionary-encoded as kinds (:mod:`cartcast.models.kinds`).
"""

import gc
import itertools
import math
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    monotonically_increasing_id,
    spark_partition_id,
)

from cartcast.functions.scores import LOG_LOSS_RANGE
from cartcast.models.bins import Bins
from cartcast.models.histograms import RunHistogram, find_runs, take_rows
from cartcast.models.kinds import (
    Codebook,
    FeatureGroup,
    KindRoutes,
    KindHistogram,
    encode_kinds,
    bit_positions,
    has_too_many_kinds,
    merge_codebooks,
    group_related_features,
)
from cartcast.models.matrix import (
    feature_array,
    is_sampled,
    retain_freed_memory,
    row_hash,
)
from cartcast.models.trees import Tree
from cartcast.operators.relational import LINE_KEY
from cartcast.sources.folders import FolderTracker, qualified, scratch_folder

# Maximum number of partial results that one task, or the driver, merges in a pass.
FAN_IN = 32

# Partial results above this total size are merged on an executor before the driver collects them.
DIRECT_BYTES = 256 << 10

_BATCHES_PER_BLOCK = 8
_GC_FREEZE_THRESHOLD = 20_000

# The (seed, fraction) used to subsample rows for a tree.
SampleSpec = tuple[int, float]


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities with the sigmoid function."""
    buffer = np.maximum(margins, -700.0)
    np.exp(np.negative(buffer, out=buffer), out=buffer)
    buffer += 1
    return np.divide(1, buffer, out=buffer)


def summed_log_loss(margins: np.ndarray, labels: np.ndarray) -> float:
    """Return the total log loss over the given rows, using clipped probabilities."""
    probs = np.clip(logistic(margins), *LOG_LOSS_RANGE)
    probs -= np.logical_not(labels)
    return -float(np.log(np.abs(probs, out=probs), out=probs).sum())


def ordered_sum(partials: RDD, partial_bytes: int = 0) -> np.ndarray:
    """Sum one array per partition in a fixed order, so the result is bitwise reproducible."""
    max_collected = min(FAN_IN, max(1, DIRECT_BYTES // max(1, partial_bytes)))

    def sum_in_order(indexed: Iterable[tuple[int, np.ndarray]]) -> list[np.ndarray]:
        return [sum(array for _, array in sorted(indexed, key=itemgetter(0)))]

    while (num_partitions := partials.getNumPartitions()) > max_collected:
        indexed = partials.mapPartitionsWithIndex(
            lambda index, partition: zip([index], partition)
        )
        groups = indexed.partitionBy(
            math.ceil(num_partitions / FAN_IN), lambda index: index // FAN_IN
        )
        partials = groups.mapPartitions(sum_in_order)
    return sum(partials.collect())


def _bin_and_partition(rows: DataFrame, bins: Bins, num_tasks: int) -> DataFrame:
    """Replace features with bin ``codes``, which are several times smaller, then repartition.

    Partitioning by order ID and sorting by key makes recomputed partitions deterministic, makes
    seeded training independent of input order, and keeps each order's candidates contiguous.
    """

    @arrow_udf("binary")
    def pack_codes(features: pa.Array) -> pa.Array:
        codes = bins.codes(feature_array(features)).T
        buffers = [None, pa.py_buffer(codes.tobytes())]
        return pa.Array.from_buffers(
            pa.binary(codes[0].nbytes), len(codes), buffers
        ).cast("binary")

    binned_df = rows.select(*LINE_KEY, "y", pack_codes("features").alias("codes"))
    partitioned_df = binned_df.repartition(num_tasks, "order_id").sortWithinPartitions(
        *LINE_KEY
    )
    return partitioned_df.select("order_id", "y", "codes", row_hash().alias("hash"))


def _repartition_per_core(blocks: DataFrame) -> DataFrame:
    """Distribute blocks round-robin to at most one partition per core, capping tasks and results.

    Coalescing would group blocks by cache locality, changing floating-point rounding in the sums.
    """
    num_cores = blocks.sparkSession.sparkContext.defaultParallelism
    if blocks.rdd.getNumPartitions() <= num_cores:
        return blocks
    # Accessing the RDD already ran the upstream shuffle. Reuse it, as a new plan would rerun it.
    indexed_df = blocks.sparkSession.createDataFrame(blocks.rdd, blocks.schema).select(
        "block",
        spark_partition_id().alias("part"),
        monotonically_increasing_id().alias("id"),
    )
    # The low bits of the ID hold the block's index within its partition.
    partition_id = ((col("part") + col("id") % (1 << 32)) % num_cores).cast("int")
    return (
        indexed_df.repartitionById(num_cores, partition_id)
        .sortWithinPartitions("id")
        .select("block")
    )


def _freeze_gc() -> None:
    """Freeze tracked objects: workers run GC after each task, and scanning modules is slower than a pass."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()


def _serialize_block(
    codes: np.ndarray, labels: np.ndarray, hashes: np.ndarray, folder: str
) -> bytes | str:
    """Serialize a block's immutable arrays. Return the bytes, or a file path if ``folder`` is set."""
    payload = b"".join(array.tobytes() for array in (hashes, codes, labels))
    if not folder:
        return payload
    with open(f"{folder}/{uuid.uuid4().hex}", "xb") as file:
        file.write(payload)
    return file.name


def _load_block(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zero-copy views of a block's codes, labels and hashes."""
    source = block["fixed"]
    num_rows = len(block["margins"])
    data = np.frombuffer(
        np.memmap(source, mode="r") if isinstance(source, str) else source, np.uint8
    )
    hashes, codes, labels = np.split(
        data, [num_rows * np.int64().itemsize, len(data) - num_rows]
    )
    codes = codes.view(block["code_type"]).reshape(-1, num_rows)
    return codes, labels.view(bool), hashes.view(np.int64)


def _gradients_and_hessians(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Pack each row's gradient and Hessian into a complex number, so one addition sums both."""
    probs = logistic(margins)
    grad_hess = np.empty(len(margins), complex)
    np.subtract(probs, labels, out=grad_hess.real)
    np.multiply(probs, 1 - probs, out=grad_hess.imag)
    return grad_hess


def _sample_bitmask(block: dict, hashes: np.ndarray, draw: SampleSpec) -> np.ndarray:
    """Return the bitmask of sampled rows, reusing the one cached with the last tree if it matches."""
    return (
        block["sample"]
        if block.get("draw") == draw
        else np.packbits(is_sampled(hashes, *draw))
    )


def _histograms(
    blocks: Iterable[dict],
    tree: Tree,
    leaves: np.ndarray,
    sizes: list,
    seed: int,
    share: float,
) -> Iterator[np.ndarray]:
    _freeze_gc()
    retain_freed_memory()
    histograms = {}
    for block in blocks:
        (codes, labels, hashes), (run_features, *runs) = (
            _load_block(block),
            block["runs"],
        )
        row_mask, leaf_indices = tree.places(codes, leaves)
        if share < 1:
            row_mask &= _sample_bitmask(block, hashes, (seed, share))
        rows = np.flatnonzero(
            np.unpackbits(row_mask, count=len(leaf_indices)).view(bool)
        )
        if run_features not in histograms:
            histograms[run_features] = RunHistogram(
                sizes, len(leaves), len(leaf_indices), run_features
            )
        grad_hess = _gradients_and_hessians(
            take_rows(block["margins"], rows), take_rows(labels, rows)
        )
        histograms[run_features].add(codes, leaf_indices, rows, grad_hess, *runs)
    zeros = np.zeros((len(leaves), sum(sizes)), complex)
    yield sum((histogram.by_feature() for histogram in histograms.values()), zeros)


def _kind_histograms(
    blocks: Iterable[dict],
    tree: Tree,
    leaves: np.ndarray,
    layout: Broadcast,
    seed: int,
    share: float,
) -> Iterator[np.ndarray]:
    _freeze_gc()
    retain_freed_memory()
    codebook, run_features, sizes = layout.value
    routes = KindRoutes(tree, leaves, codebook, sizes)
    histogram = KindHistogram(codebook, run_features, sizes, len(leaves))
    for block in blocks:
        kinds, labels, hashes = _load_block(block)
        leaf_masks = routes.reached(kinds, run_features, block["runs"])
        row_mask = leaf_masks != 0
        if share < 1:
            sample_mask = _sample_bitmask(block, hashes, (seed, share))
            row_mask &= np.unpackbits(sample_mask, count=len(row_mask)).view(bool)
        rows = np.flatnonzero(row_mask)
        grad_hess = _gradients_and_hessians(
            take_rows(block["margins"], rows), take_rows(labels, rows)
        )
        leaf_indices = (
            bit_positions(take_rows(leaf_masks, rows))
            if len(leaves) > 1
            else np.intp(0)
        )
        histogram.add(kinds, block["runs"], rows, leaf_indices, grad_hess)
    yield histogram.by_feature()


def _make_leaf_finder(
    tree: Tree, layout: Broadcast | None
) -> Callable[[np.ndarray, dict], np.ndarray]:
    """Return a function that maps rows to leaves by bin code, or by kind if ``layout`` is given."""
    if layout is None:
        return lambda codes, block: tree.leaves(codes)
    (codebook, run_features, sizes), leaves = layout.value, tree.leaf_numbers()
    routes = KindRoutes(tree, leaves, codebook, sizes)

    def find_leaves(kinds: np.ndarray, block: dict) -> np.ndarray:
        return leaves.take(
            bit_positions(routes.reached(kinds, run_features, block["runs"])),
            mode="wrap",
        )

    return find_leaves


def _apply_tree_to_blocks(
    blocks: Iterable[dict],
    tree: Tree,
    earlier_outcomes: int,
    draw: SampleSpec | None,
    layout: Broadcast | None = None,
) -> Iterator[dict]:
    _freeze_gc()
    retain_freed_memory()
    find_leaves = _make_leaf_finder(tree, layout)
    for block in blocks:
        codes, labels, hashes = _load_block(block)
        leaves = find_leaves(codes, block)
        margins = block["margins"] + tree.values.take(leaves, mode="wrap")
        loss = summed_log_loss(margins, labels)
        tree_metrics = np.append(loss, np.bincount(leaves, minlength=len(tree.values)))
        metrics = [*block["outcomes"][:earlier_outcomes], tree_metrics]
        sample_mask = _sample_bitmask(block, hashes, draw) if draw else None
        yield block | {
            "margins": margins,
            "outcomes": metrics,
            "draw": draw,
            "sample": sample_mask,
        }


def _build_codebook(
    blocks: RDD, groups: list[FeatureGroup], sizes: list[int]
) -> Codebook:
    """Build the codebook over all rows, recursively halving feature groups with too many kinds."""

    def build_partition_codebook(partition: Iterable[dict]) -> Iterator[Codebook]:
        block_codes = (_load_block(block)[0] for block in partition)
        codebooks = (
            {group: codes[list(group)] for group in groups} for codes in block_codes
        )
        yield merge_codebooks(codebooks, sizes)

    codebook = blocks.mapPartitions(build_partition_codebook).treeReduce(
        lambda *pair: merge_codebooks(pair, sizes)
    )
    oversized = [group for group in groups if has_too_many_kinds(codebook[group])]
    halves = [
        half
        for group in oversized
        for half in (group[: len(group) // 2], group[len(group) // 2 :])
    ]
    valid_codebook = {
        group: codebook[group] for group in groups if group not in oversized
    }
    return (
        valid_codebook | _build_codebook(blocks, halves, sizes)
        if halves
        else valid_codebook
    )


@cache
class _PickledCallable:
    """Wrapper that pickles a function or class only once and unpickles as that callable in a task."""

    def __init__(self, func: Callable):
        self._pickled = cloudpickle.dumps(func)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


class TreeMetrics(NamedTuple):
    """The total log loss after adding a tree, and the row count of each of its leaves."""

    loss: float
    leaf_rows: np.ndarray


class GradientPasses:
    """Manages the cached training rows and their margins while a booster is fitted.

    :meth:`settle` checkpoints the margins to the shared folder, so executor loss only replays the
    trees added since then. :meth:`close` releases the blocks and the last checkpoint.
    """

    def __init__(
        self,
        rows: DataFrame,
        bins: Bins,
        margins: Callable[[np.ndarray], np.ndarray],
        num_tasks: int | None = None,
    ):
        """Bin a labelled model matrix and call ``margins`` on the codes to get initial margins.

        Rows are sorted in ``num_tasks`` partitions, defaulting to the input's partition count.
        """

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in map(
                pa.Table.from_batches, itertools.batched(batches, _BATCHES_PER_BLOCK)
            ):
                packed = np.frombuffer(
                    b"".join(chunk["codes"].to_numpy()), bins.code_type
                )
                codes = np.ascontiguousarray(packed.reshape(len(chunk), -1).T)
                labels = chunk["y"].to_numpy() == 1
                hashes = chunk["hash"].to_numpy()
                block = {
                    "fixed": _serialize_block(codes, labels, hashes, local_folder),
                    "code_type": codes.dtype,
                    "runs": find_runs(codes, chunk["order_id"].to_numpy()),
                    "margins": margins(codes),
                    "outcomes": [],
                }
                yield pa.record_batch({"block": [pickle.dumps(block)]})

        self._spark = rows.sparkSession
        self._checkpoints = FolderTracker()
        local_folder = self._new_folder()
        self._sizes = [1 + len(edges) for edges in bins.thresholds]
        self._layout: Broadcast | None = None
        self._cached: list[RDD] = []
        self._checkpoint, self._unsettled = "", 0
        binned_df = _bin_and_partition(
            rows, bins, num_tasks or rows.rdd.getNumPartitions()
        )
        blocks_df = _repartition_per_core(
            binned_df.mapInArrow(build_blocks, "block binary")
        )
        self._cache(blocks_df.rdd.map(lambda row: pickle.loads(row.block)))
        self.settle()

    def use_kinds(self) -> None:
        """Dictionary-encode bin codes as kinds to speed up later passes. Call before adding trees.

        Feature groups are inferred from the first block. They affect performance, not the sums.
        """
        blocks = self._cached[-1]
        sizes = self._sizes
        previous_folder = self._folder

        def infer_feature_groups(
            block: dict,
        ) -> tuple[FeatureGroup, list[FeatureGroup]]:
            run_features, *_ = block["runs"]
            return run_features, group_related_features(
                _load_block(block)[0], run_features, sizes
            )

        def encode_block(block: dict) -> dict:
            codes, labels, hashes = _load_block(block)
            kinds, run_codes = encode_kinds(codes, *layout.value)
            serialized = _serialize_block(kinds, labels, hashes, local_folder)
            return block | {
                "fixed": serialized,
                "code_type": kinds.dtype,
                "runs": run_codes,
            }

        run_features, groups = blocks.map(infer_feature_groups).first()
        codebook = _build_codebook(blocks, groups, sizes)
        self._layout = layout = self._spark.sparkContext.broadcast(
            (codebook, run_features, sizes)
        )
        local_folder = self._new_folder()
        self._cache(blocks.map(encode_block))
        self.settle()
        self._checkpoints.remove(self._spark, [previous_folder])

    def histograms(
        self, tree: Tree, leaves: np.ndarray, seed: int, row_share: float
    ) -> np.ndarray:
        """Sum gradients and Hessians by leaf, feature and bin over the rows sampled with ``seed``."""
        if self._layout is None:
            partials = self._mapped(
                _histograms, tree, leaves, self._sizes, seed, row_share
            )
        else:
            partials = self._mapped(
                _kind_histograms, tree, leaves, self._layout, seed, row_share
            )
        sums = self._total(
            partials, len(leaves) * sum(self._sizes) * np.dtype(complex).itemsize
        )
        is_valid_bin = np.arange(max(self._sizes)) < np.array(self._sizes)[:, None]
        histograms = np.zeros((2, len(leaves), *is_valid_bin.shape))
        histograms[:, :, is_valid_bin] = sums.real, sums.imag
        return histograms

    def add(self, tree: Tree, next_sample: SampleSpec | None = None) -> None:
        """Add a tree's leaf values to the margins. The update runs lazily, during the next pass.

        If ``next_sample`` is given, also precompute the row sample for all levels of the next tree.
        """
        self._cache(
            self._mapped(
                _apply_tree_to_blocks, tree, self._unsettled, next_sample, self._layout
            )
        )
        self._unsettled += 1

    def settle(self) -> list[TreeMetrics]:
        """Checkpoint the margins and return metrics for each tree added since the last checkpoint."""
        blocks, self._unsettled = self._cached[-1], 0
        blocks.checkpoint()
        partials = blocks.mapPartitions(
            lambda partition: [sum(np.array(block["outcomes"]) for block in partition)]
        )
        metrics = self._total(partials)
        self._checkpoints.remove(self._spark, [self._checkpoint])
        self._checkpoint = blocks.getCheckpointFile()
        self._checkpoints.add(self._checkpoint)
        return [TreeMetrics(float(row[0]), row[1:].astype(np.int64)) for row in metrics]

    def close(self) -> None:
        """Unpersist the cached blocks and delete their files and checkpoint."""
        while self._cached:
            self._cached.pop().unpersist()
        if self._layout is not None:
            self._layout.unpersist()
        self._checkpoints.remove(self._spark, [self._checkpoint, self._folder])

    def _new_folder(self) -> str:
        """Create a folder for block files. Return its local path, or an empty string if not mounted."""
        self._folder = scratch_folder(self._spark, "blocks")
        self._checkpoints.add(self._folder)
        url = urlparse(qualified(self._spark, self._folder))
        return unquote(url.path) if url.scheme == "file" else ""

    def _cache(self, blocks: RDD) -> None:
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))

    def _mapped(self, func: Callable, tree: Tree, *args: object) -> RDD:
        func, tree_cls, fields = (
            _PickledCallable(func),
            _PickledCallable(type(tree)),
            tuple(tree),
        )
        return self._cached[-1].mapPartitions(
            lambda partition: func(partition, tree_cls(*fields), *args)
        )

    def _total(self, partials: RDD, partial_bytes: int = 0) -> np.ndarray:
        total = ordered_sum(partials, partial_bytes)
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return total
