"""Exact substring deduplication using a compacted word-level de Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1. A repeated passage
is a path of edges that occur more than once.

1. Consecutive windows with the same minimizer (their lowest-hashed shorter n-gram, stored as
   ``anchor``) are grouped into a *segment*. Equal windows have equal minimizers, so a segment with
   a unique minimizer contains no repeated edge, and one whose minimizer always occurs in the same
   context is a non-branching path.
2. The remaining segments are where duplicates begin, end or diverge. Each may be repeated in full,
   so each is a candidate path. To find overlaps between different segments, one copy of each is
   expanded into individual edges, which are counted and checked for branches at both ends.
3. Joining incoming to outgoing edges eliminates all non-branching nodes. The remaining nodes split
   the repeated edges into long non-branching paths, each with its offsets in its document.
4. The words at these offsets are reread for verification. A path is accepted only if the same words
   also occur at another location, so 64-bit edge hash collisions cannot cause false removals.

Occurrences are counted and joined back, never collected into lists, so a passage can safely appear
in every document. Texts are shuffled once, to bucket them by row key; later joins shuffle only the
offsets.
"""

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256
from itertools import compress

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    first,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from cartcast.llm.hashing import SpanHashes, mix_bits
from cartcast.llm.tables import ROW_KEY, write_bucketed, checkpoint_frame, row_key
from cartcast.llm.tasks import map_texts, utf8
from cartcast.operators.relational import first_per_group
from cartcast.operators.skew import repartition_for_skew_join

WINDOW_WORDS = 35

_RANGE_COLUMNS = [*ROW_KEY, "start", "stop"]
_RESULT_SCHEMA = "row_id long, row_hash long, doc_id long, n_words long, n_removed long, kept_text binary"
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def _word_hashes(text: bytes) -> np.ndarray:
    """Hash each word, adding a sentinel hash at both ends of the text."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, [b"", *text.split(), b""]), np.uint64
    )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _extract_segments(text: bytes, window: int) -> tuple:
    """Return each segment's start and exclusive stop window, minimizer and content hash.

    The content hash includes one extra word on each side to detect a branch at either end.
    """
    hashes = _word_hashes(text)
    n_words = len(hashes) - 2
    ngram_size = (window + 3) // 4
    if n_words < window:
        return [], [], [], []
    span_hashes = SpanHashes(hashes)
    positions = np.arange(n_words - ngram_size + 1)
    ngram_hashes = mix_bits(span_hashes.of(positions + 1, positions + 1 + ngram_size))
    sort_keys = ngram_hashes & ~_POSITION_MASK | positions.astype(np.uint64)
    minimizer_positions = (
        _sliding_min(sort_keys, window - ngram_size + 1) & _POSITION_MASK
    ).astype(np.int64)
    bounds = np.flatnonzero(np.diff(minimizer_positions, prepend=-1, append=-1)).astype(
        np.int32
    )
    starts, stops = bounds[:-1], bounds[1:]
    content_hashes = span_hashes.of(starts, stops + window + 1)
    return (
        starts,
        stops,
        ngram_hashes[minimizer_positions[starts]].view(np.int64),
        content_hashes.view(np.int64),
    )


def _extract_edges(
    text: bytes, starts: np.ndarray, stops: np.ndarray, window: int
) -> tuple:
    """Return the position, hash and adjacent word hashes of each window in the given segments.

    At a segment boundary, the segment's content hash replaces the adjacent word hash so that paths
    cannot extend beyond the segment.
    """
    hashes = _word_hashes(text)
    span_hashes = SpanHashes(hashes)
    positions = np.flatnonzero(_coverage_mask(len(hashes), starts, stops))
    before = hashes.copy()
    after = hashes[window + 1 :].copy()
    before[starts] = after[stops - 1] = span_hashes.of(starts, stops + window + 1)
    columns = (
        span_hashes.of(positions + 1, positions + 1 + window),
        before[positions],
        after[positions],
    )
    return positions.astype(np.int32), *(column.view(np.int64) for column in columns)


def _compute_path_digests(text: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple:
    words = text.split()
    return (
        starts,
        stops,
        [
            sha256(b" ".join(words[start:stop])).digest()
            for start, stop in zip(starts, stops)
        ],
    )


def _coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by at least one range."""
    start_counts, stop_counts = (
        np.bincount(positions, minlength=size + 1) for positions in (starts, stops)
    )
    return np.cumsum(start_counts - stop_counts)[:size] > 0


def _flat_map_texts(
    texts: DataFrame, func: Callable[..., tuple], **columns: str
) -> DataFrame:
    """Flat-map texts with ``func``, which returns one array per column, and checkpoint the rows."""

    def map_batch(*inputs: list) -> Iterator[tuple]:
        for *args, row_id, row_hash in zip(*inputs):
            yield row_id, row_hash, *func(*args)

    array_schema = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in columns.items()
    )
    input_cols = [name for name in texts.columns if name not in ROW_KEY]
    rows = map_texts(
        texts.select(*input_cols, *ROW_KEY),
        map_batch,
        f"row_id long, row_hash long, {array_schema}",
    )
    return checkpoint_frame(rows.select(*ROW_KEY, inline(arrays_zip(*columns))))


def _materialize_texts(docs: DataFrame) -> DataFrame:
    """Write each distinct row's ``text``, ``doc_id`` and ``copies`` count, bucketed by row key."""
    grouped = docs.select(utf8(), col("doc_id").cast("long"), *row_key()).groupBy(
        *ROW_KEY
    )
    first_values = (first(name).alias(name) for name in ("text", "doc_id"))
    return write_bucketed(
        grouped.agg(*first_values, count("*").alias("copies")), ROW_KEY
    )


def _join_ranges(texts: DataFrame, ranges: DataFrame, how: str = "inner") -> DataFrame:
    """Join each text to the ``starts`` and ``stops`` of its ranges (at most one range per word)."""
    ranges_per_row = ranges.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "stop")).alias("all")
    )
    bounds = col("all.start").alias("starts"), col("all.stop").alias("stops")
    return texts.join(ranges_per_row.select(*ROW_KEY, *bounds), ROW_KEY, how)


def _filter_repeated_keys(
    occurrences: DataFrame, key: str, **flag_columns: str
) -> DataFrame:
    """Keep rows with a duplicate ``key``, flagging whether the given columns vary for that key."""
    flags = [
        (F.min(column) != F.max(column)).alias(flag)
        for flag, column in flag_columns.items()
    ]
    key_stats = occurrences.groupBy(key).agg(count("*").alias("count"), *flags)
    repeated_keys = repartition_for_skew_join(
        key_stats.filter(col("count") > 1).drop("count")
    )
    return occurrences.join(repeated_keys, key)


def _find_repeated_segments(docs: DataFrame, window: int) -> DataFrame:
    """Return segments with a repeated minimizer, flagging those where the graph ``branches``."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = docs.select(utf8(), *row_key())
    columns = {"start": "int", "stop": "int", "anchor": "long", "content": "long"}
    segments = _flat_map_texts(
        texts, partial(_extract_segments, window=window), **columns
    )
    return checkpoint_frame(
        _filter_repeated_keys(segments, "anchor", branches="content")
    )


def _find_shared_edges(
    texts: DataFrame, branching: DataFrame, window: int
) -> DataFrame:
    """Return edges shared by different segments, with flags for a branch at either end."""
    variants = first_per_group(branching, ["anchor", "content"], _RANGE_COLUMNS)
    columns = {"start": "int", "edge": "long", "before": "long", "after": "long"}
    texts_with_ranges = _join_ranges(texts.select("text", *ROW_KEY), variants)
    edges = _flat_map_texts(
        texts_with_ranges, partial(_extract_edges, window=window), **columns
    )
    shared = _filter_repeated_keys(edges, "edge", merges="before", forks="after")
    return shared.withColumn("stop", col("start") + 1).select(
        *_RANGE_COLUMNS, "merges", "forks"
    )


def _compact_paths(edges: DataFrame) -> DataFrame:
    """Merge consecutive runs of edges into maximal non-branching paths."""
    incoming = edges.select(*ROW_KEY, col("stop").alias("node"), "forks")
    outgoing = edges.select(*ROW_KEY, col("start").alias("node"), "merges")
    nodes = incoming.join(outgoing, [*ROW_KEY, "node"], "full")
    junctions = nodes.filter(coalesce(col("forks") | col("merges"), lit(True)))
    next_junction = lead("node").over(Window.partitionBy(*ROW_KEY).orderBy("node"))
    return (
        junctions.withColumns({"start": col("node"), "stop": next_junction})
        .filter(col("merges").isNotNull())
        .select(*_RANGE_COLUMNS)
    )


def _find_verified_paths(
    segments: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Return the word ranges of paths whose text is verified to occur more than once."""
    branching = segments.filter("branches")
    non_branching = segments.filter(~col("branches")).select(*_RANGE_COLUMNS).distinct()
    non_branching = non_branching.withColumns(
        {"merges": lit(False), "forks": lit(False)}
    )
    edges = checkpoint_frame(
        non_branching.unionByName(_find_shared_edges(texts, branching, window))
    )

    paths = _compact_paths(edges).unionByName(branching.select(*_RANGE_COLUMNS))
    texts_with_ranges = _join_ranges(
        texts, paths.withColumn("stop", col("stop") + window - 1)
    )
    # Two copies of a duplicate row are enough to verify all its paths, so read at most two.
    copy_number = explode(sequence(lit(1), least("copies", lit(2)))).alias("copy")
    texts_to_verify = texts_with_ranges.select(
        "text", "starts", "stops", *ROW_KEY, copy_number
    ).drop("copy")
    digests = _flat_map_texts(
        texts_to_verify, _compute_path_digests, start="int", stop="int", digest="binary"
    )
    return _filter_repeated_keys(digests, "digest").select(*_RANGE_COLUMNS)


def find_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id``, ``start``, ``stop`` and ``n_paths`` for spans covered by repeated windows.

    Word offsets are zero-based and ``stop`` is exclusive. Overlapping paths are merged into one
    span, and duplicate rows are reported once.
    """
    segments = _find_repeated_segments(docs, window)
    texts = _materialize_texts(docs)
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    bounds = F.min("start").alias("start"), F.max("stop").alias("stop")
    return (
        _find_verified_paths(segments, texts, window)
        .distinct()
        .withColumn("begins", col("start") >= prev_max_stop)
        .withColumn("stretch", count_if("begins").over(window_spec))
        .groupBy(*ROW_KEY, "stretch")
        .agg(*bounds, count("*").alias("n_paths"))
        .join(texts.select("doc_id", *ROW_KEY), ROW_KEY)
        .select("doc_id", "start", "stop", "n_paths")
    )


def _remove_paths(texts: DataFrame, paths: DataFrame) -> DataFrame:
    """Remove words covered by ``paths`` and return each row's key, counts and remaining text."""

    def remove_words(*columns: list) -> Iterator[tuple]:
        for text, starts, stops, *id_values in zip(*columns):
            words = kept_words = text.split()
            if starts is not None:
                kept_words = list(
                    compress(
                        words, (~_coverage_mask(len(words), starts, stops)).tolist()
                    )
                )
            yield *id_values, len(words), len(words) - len(kept_words), b" ".join(
                kept_words
            )

    texts_with_ranges = _join_ranges(texts, paths, "left")
    cleaned = map_texts(
        texts_with_ranges.select("text", "starts", "stops", *ROW_KEY, "doc_id"),
        remove_words,
        _RESULT_SCHEMA,
    )
    return cleaned.withColumn("kept_text", col("kept_text").cast("string"))


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` for each input row.

    A word is removed if it falls in a window that also occurs elsewhere in any document. All
    occurrences are removed, so a duplicate row loses all its windows. The remaining words are
    joined with single spaces. No words are removed from texts shorter than a window, including null
    and empty texts. Texts are searched in full regardless of length.
    """
    segments = _find_repeated_segments(docs, window)
    texts = _materialize_texts(docs)
    paths = _find_verified_paths(segments, texts, window)
    cleaned = _remove_paths(texts.filter(col("copies") == 1), paths)
    if not (duplicates := texts.filter(col("copies") > 1)).isEmpty():
        cleaned_duplicates = docs.select(*row_key()).join(
            repartition_for_skew_join(_remove_paths(duplicates, paths)), ROW_KEY
        )
        cleaned = cleaned.unionByName(cleaned_duplicates)
    return cleaned.drop(*ROW_KEY)
