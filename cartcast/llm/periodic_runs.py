"""Detect and collapse consecutive repetitions of a phrase in a text.

A *run* is a maximal span of words whose smallest period repeats several times. Runs are found with
the dictionary of basic factors (Karp, Miller and Rosenberg, 1972), which assigns an integer *name*
to every factor (substring) of 1, 2, 4, ... words so that equal factors share a name:

1. The occurrences of a factor within a window of twice its length form an arithmetic progression,
   whose step is a candidate period.
2. Each candidate is extended in both directions by comparing names, longest factors first.
3. A run is found once for each rotation of its phrase, so the results are deduplicated.

Names are exact IDs, not hashes. A text of n words takes O(n log n) space in the worst case, and far
less if it has little repetition. Documents are independent, so this is one pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, get, size, struct, when

from cartcast.llm.tasks import text_column
from cartcast.llm.word_arrays import counts_to_offsets, split_words

_UNIQUE = -1
_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, kept binary"


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` periods long."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        # Detection needs a factor one to two periods long and its next occurrence, which a run of
        # three periods always contains.
        if self.min_repeats < 3:
            raise ValueError("A run must repeat its phrase at least three times")


class BasicFactors:
    """Dictionary of basic factors: a name for each position and power-of-two factor length.

    A factor that occurs only once is marked ``_UNIQUE``, as is every longer factor containing it.
    ``proposals`` holds the start position and step of each arithmetic progression, per length.
    """

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self.names: list[np.ndarray] = []
        self.proposals = [np.zeros((2, 0), np.int64)]
        positions, keys = np.arange(self.size), symbols
        while len(positions):
            length = 1 << len(self.names)
            names = self._add_level(positions, keys)
            positions = np.flatnonzero(
                (names[:-length] != _UNIQUE) & (names[length:] != _UNIQUE)
            )
            keys = (
                names[positions].astype(np.int64) * self.size
                + names[positions + length]
            )

    def _add_level(self, positions: np.ndarray, keys: np.ndarray) -> np.ndarray:
        length = 1 << len(self.names)
        order = np.argsort(keys, kind="stable")
        positions, keys = positions[order], keys[order]
        has_successor = np.append(keys[1:] == keys[:-1], False)
        is_successor = np.roll(has_successor, 1)
        names = np.full(self.size, _UNIQUE, np.int32)
        names[positions] = np.where(
            has_successor | is_successor, np.cumsum(~is_successor), _UNIQUE
        )
        self.names.append(names)

        # Steps of half the length or less are already covered by a shorter factor.
        steps = (np.roll(positions, -1) - positions) * has_successor
        starts_progression = (
            (2 * steps > length) & (steps <= length) & (steps != np.roll(steps, 1))
        )
        self.proposals.append(
            np.stack([positions[starts_progression], steps[starts_progression]])
        )
        return names

    def extension(
        self, positions: np.ndarray, periods: np.ndarray, backwards: bool
    ) -> np.ndarray:
        """Return the longest common extension of each position and the position one period later.

        If ``backwards`` is set, count the matching symbols before the positions instead.
        """
        match_lengths = np.zeros(len(positions), np.int64)
        for level, names in reversed(list(enumerate(self.names))):
            starts = (
                positions - match_lengths - (1 << level)
                if backwards
                else positions + match_lengths
            )
            in_bounds = np.flatnonzero((starts >= 0) & (starts + periods < self.size))
            left = names[starts[in_bounds]]
            right = names[starts[in_bounds] + periods[in_bounds]]
            match_lengths[in_bounds[(left == right) & (left != _UNIQUE)]] += 1 << level
        return match_lengths


def find_runs(symbols: np.ndarray, rule: RunRule = RunRule()) -> np.ndarray:
    """Return (start, length, period) for each run in ``symbols``, sorted by start and period."""
    factors = BasicFactors(symbols)
    positions, periods = np.concatenate(factors.proposals, axis=1)
    left_extension = factors.extension(positions, periods, backwards=True)
    lengths = (
        left_extension
        + periods
        + factors.extension(positions, periods, backwards=False)
    )
    is_long_enough = lengths >= np.maximum(rule.min_words, rule.min_repeats * periods)
    runs = np.column_stack([positions - left_extension, periods, lengths])[
        is_long_enough
    ]
    return np.unique(runs, axis=0)[:, [0, 2, 1]]


def _find_text_runs(
    texts: list[bytes], rule: RunRule
) -> Iterator[tuple[int, list[tuple], bytes]]:
    """Return the word count, runs and collapsed text for each text in a batch.

    The whole batch is searched at once. Texts use disjoint symbols, so no run spans two texts.
    """
    tokenized = split_words(texts)
    doc_indices = tokenized.owners()
    num_words = len(tokenized.words)
    symbols = (
        doc_indices * num_words + tokenized.words.dictionary_encode().indices.to_numpy()
    )
    doc_offsets = counts_to_offsets(tokenized.counts).tolist()
    keep_mask = np.ones(num_words, bool)
    runs: list[list[tuple]] = [[] for _ in texts]
    for start, length, period in find_runs(symbols, rule).tolist():
        runs[doc_indices[start]].append(
            (start - doc_offsets[doc_indices[start]], length, period)
        )
        keep_mask[start + period : start + length] = False
    return zip(tokenized.counts.tolist(), runs, tokenized.joined(keep_mask))


def _runs_column(rule: RunRule) -> Column:
    return text_column(lambda texts: _find_text_runs(texts, rule), _RESULT_SCHEMA)


def find_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and ``collapsed_text`` for each input row.

    Words are split on ASCII whitespace and indexed from 0. Runs are sorted by ``start`` and then
    ``period``, and may overlap. The collapsed text drops every word after the first period of any
    run and joins the rest with single spaces. A null or empty text has no runs and collapses to an
    empty string. Texts are searched in full regardless of length, and duplicate rows get the same
    result.
    """
    with_runs = docs.select("doc_id", _runs_column(rule).alias("found"))
    collapsed = col("found.kept").cast("string").alias("collapsed_text")
    return with_runs.select("doc_id", "found.n_words", "found.runs", collapsed)


def collapse_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Collapse the runs in ``text``, leaving other columns and rows without runs unchanged."""
    with_runs = docs.select(struct("*").alias("row"), _runs_column(rule).alias("found"))
    collapsed = when(size("found.runs") > 0, col("found.kept").cast("string"))
    row = col("row").withField("text", coalesce(collapsed, "row.text"))
    return with_runs.select(row.alias("row")).select("row.*")


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest length-to-period ratio (first on ties), or null if none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)
