"""Pack documents into bounded-length sequences with bulk-synchronous best-fit bin packing.

Each iteration range-partitions and sorts the pending pieces together with the gaps (remaining
capacity) of the open sequences, largest first. In that order the gaps form a stack, and each piece
pops the top one: the smallest gap that fits it and that no higher-ranked piece has taken. A gap and
its piece share a *level*, the stack height, so the sweep needs only counts from each partition and
can then run in parallel by level. Unmatched pieces open only as many new sequences as are certainly
needed, the gaps are updated, and the remaining pieces are deferred to the next iteration. Packing
typically finishes in 5 to 12 iterations.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    reduce,
    sequence,
    shiftright,
    struct,
    when,
)

from cartcast.llm.tables import checkpoint_frame, content_hash
from cartcast.llm.tasks import map_texts, utf8
from cartcast.llm.tokens import ID_TYPE, id_bytes, shared_encoder
from cartcast.operators.relational import union_all
from cartcast.sources.tables import create_local_df

SEQUENCE_TOKENS = 4096

# monotonically_increasing_id() uses this many low bits for the row, and the rest for the partition.
_ROW_BITS = 33


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns the columns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (token IDs encoded
    as little-endian 32-bit integers). A null or empty text yields one piece containing only
    ``end_id``. Duplicate rows yield duplicate pieces.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer_file)
    end_id_bytes = id_bytes([end_id])

    def tokenize_and_split(texts: list[bytes], doc_ids: list) -> Iterator[tuple]:
        encode = encoder.get().encode
        for text, doc_id in zip(texts, doc_ids):
            ids = np.frombuffer(encode(text) + end_id_bytes, ID_TYPE)
            for piece_index, start in enumerate(range(0, len(ids), capacity)):
                piece = ids[start : start + capacity]
                yield doc_id, piece_index, start, len(piece), piece.tobytes()

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(docs.select(utf8(), "doc_id"), tokenize_and_split, schema)


@dataclass
class _SweepPlan:
    """Global state shared by all range partitions in one packing iteration."""

    carries: list[tuple]
    shortest: int
    lowest_level: int
    new_sequences: int
    pieces_per_new: int
    left_waiting: int


def _plan_sweep(runs: list[Row], capacity: int) -> _SweepPlan:
    """Plan one iteration by accumulating the stack height over the sorted runs of equal size."""
    lengths = [run.size for run in runs if run.is_piece]
    max_length, min_length = lengths[0], lengths[-1]
    carries = []
    levels = []
    unmatched_by_min_size = {}
    height = excess = overflow = num_unmatched = 0
    for run in (run for run in runs if run.size >= min_length):
        # A gap that fits several of the longest pieces provides one slot for each.
        slots = -1 if run.is_piece else max(run.size // max_length, 1)
        carries.append((run.range, run.size, run.is_piece, run.first, height, slots))
        height += slots * run.rows
        excess += run.size * run.rows * (1 if run.is_piece else -1)
        if run.is_piece:
            levels.append(height + 1)
            overflow = max(overflow, excess)
        if -height > num_unmatched:
            num_unmatched = unmatched_by_min_size[run.size] = -height

    def count_longer_than(divisor: int) -> int:
        """Count the unmatched pieces longer than ``capacity / divisor``."""
        return max(
            (
                n
                for size, n in unmatched_by_min_size.items()
                if size * divisor > capacity
            ),
            default=0,
        )

    # Defer much shorter pieces: a new sequence fits more of them than this iteration would assign.
    pieces_per_new = capacity // max(unmatched_by_min_size, default=1)
    num_eligible = count_longer_than(pieces_per_new + max(pieces_per_new // 2, 1))
    num_new = min(
        max(-(-overflow // capacity), count_longer_than(2)),
        -(-num_eligible // pieces_per_new),
    )
    return _SweepPlan(
        carries,
        min_length,
        min(levels),
        num_new,
        pieces_per_new,
        max(num_unmatched - num_new * pieces_per_new, 0),
    )


def _rank_entries(entries: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Rank the pieces and gaps, and collect their runs of equal size to the driver.

    There are at most two runs per size, plus one per range partition.
    """
    ordered = entries.orderBy(desc("size"), "is_piece", "tie", "key")
    ranked = checkpoint_frame(ordered.withColumn("rank", monotonically_increasing_id()))
    ranked = ranked.withColumn("range", shiftright("rank", _ROW_BITS))
    runs = ranked.groupBy("range", "size", "is_piece").agg(
        F.min("rank").alias("first"), count("*").alias("rows")
    )
    return ranked, sorted(runs.collect(), key=lambda run: run.first)


def _match_pieces_to_gaps(
    ranked: DataFrame, plan: _SweepPlan, num_sequences: int
) -> DataFrame:
    """Return each pending piece with its ``sequence_id``, which is null if it is deferred."""
    schema = (
        "range long, size long, is_piece boolean, first long, height long, slots long"
    )
    carries = broadcast(create_local_df(ranked.sparkSession, plan.carries, schema))
    height = col("height") + (col("rank") - col("first")) * col("slots")
    max_level = height + greatest("slots", lit(0))
    min_level = greatest(least(height + 1, max_level), lit(plan.lowest_level))
    with_levels = (
        ranked.join(carries, ["range", "size", "is_piece"])
        .filter(min_level <= max_level)
        .withColumn("level", explode(sequence(min_level, max_level)))
    )

    # Within a level, gaps and pieces alternate, with at most one of each per size. Pieces that
    # find the stack empty get levels 0, -1, -2 and so on, in rank order.
    gap_key = lag("key").over(Window.partitionBy("level").orderBy("rank"))
    new_index = call_function("div", -col("level"), lit(plan.pieces_per_new))
    sequence_id = coalesce(
        gap_key, when(new_index < plan.new_sequences, new_index + num_sequences)
    )
    return (
        with_levels.withColumn("sequence_id", sequence_id)
        .filter("is_piece")
        .select("size", "is_piece", "tie", "key", "sequence_id")
    )


def _get_remaining_gaps(
    gaps: DataFrame, assigned: DataFrame, min_length: int
) -> DataFrame:
    """Subtract the assigned pieces from their gaps and drop gaps smaller than ``min_length``."""
    size_deltas = assigned.select(
        col("sequence_id").alias("key"), (-col("size")).alias("size")
    )
    remaining = (
        gaps.unionByName(size_deltas).groupBy("key").agg(F.sum("size").alias("size"))
    )
    return remaining.filter(col("size") >= min_length).withColumns(
        {"is_piece": lit(False), "tie": lit(0)}
    )


def _assign_sequences(entries: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece, identified by ``key``."""
    assignments = [entries.limit(0).withColumn("sequence_id", col("key"))]
    num_sequences = 0
    while True:
        ranked, runs = _rank_entries(entries)
        if not runs:
            break
        plan = _plan_sweep(runs, capacity)
        matched = checkpoint_frame(_match_pieces_to_gaps(ranked, plan, num_sequences))
        assignments.append(matched.filter(col("sequence_id").isNotNull()))
        if not plan.left_waiting:
            break
        new_sequences = ranked.sparkSession.range(
            num_sequences, num_sequences + plan.new_sequences
        ).toDF("key")
        gaps = ranked.filter(~col("is_piece")).select("key", "size")
        gaps = gaps.unionByName(new_sequences.withColumn("size", lit(capacity)))
        pending = matched.filter(col("sequence_id").isNull()).drop("sequence_id")
        entries = pending.unionByName(
            _get_remaining_gaps(gaps, assignments[-1], plan.shortest)
        )
        num_sequences += plan.new_sequences

    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("size"), "tie", "key"
    )
    offset = F.sum("size").over(sequence_window) - col("size")
    return union_all(assignments).select("key", "sequence_id", offset.alias("offset"))


def best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack pieces contiguously, adding a zero-based ``sequence_id`` and an ``offset`` within it.

    Existing columns with those names are replaced, and all others are preserved. Every row,
    including duplicates, is assigned exactly once. Ties in length are broken by a row hash, so the
    result does not depend on partitioning. A ``length`` outside 1 to ``capacity`` raises an error.
    """
    length = col("length").cast("long")
    size = when(length.between(1, capacity), length).otherwise(
        raise_error(f"A piece must have 1 to {capacity} tokens")
    )
    pieces = pieces.drop("sequence_id", "offset")
    keyed_pieces = checkpoint_frame(
        pieces.select(
            size.alias("size"),
            content_hash(pieces.columns).alias("tie"),
            monotonically_increasing_id().alias("key"),
            struct("*").alias("row"),
        )
    )
    assignments = _assign_sequences(
        keyed_pieces.drop("row").withColumn("is_piece", lit(True)), capacity
    )
    return keyed_pieces.join(assignments, "key").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated ``ids`` and their ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            reduce("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.offset").alias("offsets"),
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize, split and pack documents, returning one row per piece.

    Each row has its ``sequence_id``, ``offset`` and ``ids_crc32`` checksum, plus ``ids`` if
    ``with_ids`` is set.
    """
    pieces = split_into_pieces(docs, tokenizer_file, end_id, capacity)
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    packed = best_fit(pieces if with_ids else pieces.drop("ids"), capacity)
    return packed.select(*sorted(packed.columns, key=lambda name: name == "ids"))
