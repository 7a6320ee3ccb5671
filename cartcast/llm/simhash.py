"""Near-duplicate detection using 64-bit SimHash and an inverted index of positional bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
search counts the matching bytes of each pair, keeps the candidates that reach this threshold and
verifies their Hamming distance.

A single byte's posting list would hold 1/256 of the corpus, so the index is sharded. At least half
of the required matches must fall in one half of the fingerprint, and each such byte combination is
a shard key (eight combinations of three bytes for ``d = 3``). Only distinct fingerprints are
indexed.

A very large corpus or near-duplicate cluster can still produce an oversized shard. The bits that
vary within it are then split round-robin into ``d + 1`` bands. Near-duplicate fingerprints match on
at least one full band, so each band is used as a sub-shard key. This repeats until no shard is
oversized, without losing any pairs. Shards are processed in tiles of bounded size, and each task
returns a spanning forest instead of all its pairs.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_and,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    lower,
    lpad,
    pmod,
    reduce,
    sequence,
    struct,
    transform,
    xxhash64,
)

from cartcast.llm.components import find_connected_components
from cartcast.llm.tables import ROW_KEY, checkpoint_frame, select_kept_rows, row_key
from cartcast.llm.tasks import map_texts, utf8
from cartcast.operators.relational import union_all
from cartcast.operators.skew import repartition_for_skew_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
TILE_ROWS = 512
MAX_SHARD_PARTS = 3

_SHARD_KEY = ["key_bytes", "shard"]
_CELL_KEY = [*_SHARD_KEY, "tile"]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 shingle hashes. ASCII letters are
    lowercased first. A text with too few words forms a single shingle; one with no words returns 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _key_byte_count(max_distance: int) -> int:
    return (8 - max_distance + 1) // 2


def _shard_masks(max_distance: int) -> list[int]:
    """Return byte masks such that any two near-duplicate fingerprints match under at least one."""
    if not 0 <= max_distance <= 6:
        raise ValueError("Counting shared bytes needs a distance from 0 to 6 bits")
    n_key_bytes = _key_byte_count(max_distance)
    subsets = [
        *combinations(range(4), n_key_bytes),
        *combinations(range(4, 8), n_key_bytes),
    ]
    masks = [
        bytes(0xFF * (position in subset) for position in range(8))
        for subset in subsets
    ]
    return [int.from_bytes(mask, "little", signed=True) for mask in masks]


def _split_bits_round_robin(bits: Column, n_bands: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``n_bands`` masks."""
    bit_values = transform(
        sequence(lit(0), lit(63)),
        lambda shift: bits.bitwiseAND(
            call_function("shiftleft", lit(1).cast("long"), shift)
        ),
    )

    def build_band_mask(band: Column) -> Column:
        band_bits = F.filter(
            array_remove(bit_values, 0), lambda _, i: i % n_bands == band
        )
        return reduce(
            band_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_bands - 1)), build_band_mask)


def _compute_shard_stats(postings: DataFrame) -> DataFrame:
    """Return the row ``count`` and ``varying`` bit mask of each shard with more than one row."""
    varying = bit_or("print").bitwiseXOR(bit_and("print"))
    stats = postings.groupBy(*_SHARD_KEY).agg(
        count("*").alias("count"), varying.alias("varying")
    )
    return checkpoint_frame(stats.filter(col("count") > 1))


def _split_shards(
    postings: DataFrame, oversized_shards: DataFrame, max_distance: int
) -> DataFrame:
    """Assign each row of an oversized shard to one sub-shard per band of the varying bits."""
    bands = oversized_shards.select(
        *_SHARD_KEY,
        _split_bits_round_robin(col("varying"), max_distance + 1).alias("hands")
    )
    sub_shard = xxhash64("shard", "hand", col("print").bitwiseAND(col("hand")))
    return checkpoint_frame(
        postings.join(bands, _SHARD_KEY)
        .withColumn("hand", explode("hands"))
        .select("print", "key_bytes", sub_shard.alias("shard"))
    )


def build_index_shards(
    fingerprints: DataFrame, max_distance: int, max_rows: int
) -> DataFrame:
    """Assign distinct ``print`` values to shards with a ``count`` between 2 and ``max_rows``.

    Every near-duplicate pair shares a shard. The limit is raised to ``2 ** max_distance`` if
    necessary, because only larger shards are guaranteed to have a varying bit for every band.
    """
    masks = array(*(lit(mask).cast("long") for mask in _shard_masks(max_distance)))
    postings = fingerprints.select(
        "print", explode(masks).alias("key_bytes")
    ).withColumn("shard", col("print").bitwiseAND(col("key_bytes")))
    within_limit = col("count") <= max(max_rows, 2**max_distance)
    final_shards = []
    while True:
        stats = _compute_shard_stats(postings)
        final_shards.append(
            postings.join(stats.filter(within_limit).drop("varying"), _SHARD_KEY)
        )
        if stats.filter(~within_limit).isEmpty():
            return union_all(final_shards)
        postings = _split_shards(postings, stats.filter(~within_limit), max_distance)


def _build_index_cells(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Create one tile per pair of shard parts, so that any two rows of a shard share a tile."""
    n_parts = ceil(col("count") / tile_rows)
    part = pmod(xxhash64("print"), n_parts)
    other_part = col("other")
    return (
        build_index_shards(fingerprints, max_distance, MAX_SHARD_PARTS * tile_rows)
        .withColumn("other", explode(sequence(lit(0), n_parts - 1)))
        .filter((part != other_part) | (n_parts == 1))
        .withColumn(
            "tile", least(part, other_part) * n_parts + greatest(part, other_part)
        )
        .select(*_CELL_KEY, "print")
    )


def _iter_complete_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield cell ids, key bytes and fingerprints from sorted rows, in chunks of complete cells."""
    pending = np.empty((0, len(_CELL_KEY) + 1), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [pending, np.column_stack([c.to_numpy() for c in batch.columns])]
        )
        is_cell_start = np.append(True, (rows[1:, :-1] != rows[:-1, :-1]).any(axis=1))
        starts = np.flatnonzero(is_cell_start)
        cell_ids = np.cumsum(is_cell_start)
        chunk_bounds = np.union1d(
            starts[np.diff(starts // TILE_ROWS, prepend=-1) > 0], starts[-1:]
        )
        for start, stop in pairwise(chunk_bounds):
            yield cell_ids[start:stop], rows[start:stop, 0], rows[start:stop, -1]
        pending = rows[starts[-1] :]
    yield np.zeros(len(pending), np.int64), pending[:, 0], pending[:, -1]


def _posting_pairs(keys: np.ndarray) -> np.ndarray:
    """Return index pairs that share a posting list, encoded as ``earlier * len(keys) + later``."""
    order = np.argsort(keys, kind="stable")
    positions = np.arange(len(keys))
    list_starts = np.searchsorted(keys[order], keys[order])
    ranks = positions - list_starts
    earlier = np.arange(ranks.sum()) + np.repeat(
        list_starts - (np.cumsum(ranks) - ranks), ranks
    )
    return order[earlier] * len(keys) + np.repeat(order, ranks)


def _find_close_pairs(
    cell_ids: np.ndarray,
    key_bytes: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidate pairs by counting matching bytes, then verify their Hamming distance.

    Shard key bytes always match, so they are counted without building posting lists for them.
    """
    unique_sentinels = -1 - np.arange(len(fingerprints))
    keys = [
        np.where(
            key_bytes >> shift & 1,
            unique_sentinels,
            cell_ids * 256 + (fingerprints >> shift & 0xFF),
        )
        for shift in range(0, 64, 8)
    ]
    match_counts = np.bincount(np.concatenate([*map(_posting_pairs, keys)]))
    is_candidate = match_counts >= 8 - max_distance - _key_byte_count(max_distance)
    left, right = np.divmod(np.flatnonzero(is_candidate), max(len(fingerprints), 1))
    is_close = (
        np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
        <= max_distance
    )
    return left[is_close], right[is_close]


def _find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, using union-find."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges between distinct ``print`` values that span each near-duplicate component."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell_ids, key_bytes, values in _iter_complete_cells(batches):
            pairs = _find_close_pairs(cell_ids, key_bytes, values, max_distance)
            roots = values[_find_local_roots(len(values), *pairs)]
            has_parent = roots != values
            yield pa.record_batch(
                {"print": values[has_parent], "other": roots[has_parent]}
            )

    cells = _build_index_cells(fingerprints, max_distance, tile_rows)
    sorted_cells = cells.repartition(*_CELL_KEY).sortWithinPartitions(
        *_CELL_KEY, "print"
    )
    return sorted_cells.mapInArrow(build_edges, "print long, other long")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, id and fingerprint, with the ``root`` fingerprint of its component."""

    def add_fingerprints(texts: list[bytes], *keys: list):
        return zip(*keys, (fingerprint(text, shingle_words) for text in texts))

    texts = docs.select(utf8(), *row_key(), "doc_id")
    schema = "row_id long, row_hash long, doc_id long, print long"
    rows = checkpoint_frame(map_texts(texts, add_fingerprints, schema))
    fingerprints = checkpoint_frame(rows.select("print").distinct())
    roots = find_connected_components(link_fingerprints(fingerprints, max_distance))
    return checkpoint_frame(
        rows.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
            "root", coalesce("root", "print")
        )
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, hexadecimal ``fingerprint`` and ``component_id`` for each input row.

    Rows within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest id
    in the connected component, or null if all its ids are null. Texts with no words have
    fingerprint 0 and are matched like any other. Rows are matched on text only, never on id.
    """
    rows = _assign_components(docs, shingle_words, max_distance)
    component_ids = rows.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    hex_fingerprint = lpad(lower(F.hex("print")), 16, "0")
    return rows.join(repartition_for_skew_join(component_ids), "root").select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest id and preserving all columns."""
    rows = _assign_components(docs, shingle_words, max_distance)
    sort_key = struct(isnull("doc_id").alias("unnamed"), *ROW_KEY)
    min_keys = rows.groupBy("root").agg(F.min(sort_key).alias("first"))
    flagged_rows = rows.join(repartition_for_skew_join(min_keys), "root").withColumn(
        "kept", sort_key == col("first")
    )
    return select_kept_rows(docs, flagged_rows)
