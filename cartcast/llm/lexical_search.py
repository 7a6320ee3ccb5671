"""Exact BM25 top-k search: term-at-a-time on short posting lists, document-at-a-time on long ones.

Query terms are joined to the inverted index, and each task gets one shard's posting lists for one
block of queries, so neither a frequent term nor a large query set overloads it. For each query it

1. sums the short lists into score accumulators, term-at-a-time;
2. treats the accumulators as one more posting list, with their maximum as its upper bound; and
3. traverses that list and the long lists document-at-a-time with MaxScore pruning, skipping
   documents that cannot enter the top k (Turtle and Flood, 1995; Fontoura et al., 2011).

Term weights and the mean document length are corpus-wide, so per-shard results merge exactly.
"""

import heapq
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    floor,
    lit,
    ln,
    pmod,
    size,
    struct,
    xxhash64,
)

from cartcast.llm.inverted_index import (
    DIRECTORY_TERM,
    InvertedIndex,
    build_index,
    split_terms,
)
from cartcast.llm.tables import checkpoint_frame
from cartcast.llm.tasks import arrow_schema, map_texts, record_batch, utf8
from cartcast.llm.word_arrays import counts_to_offsets
from cartcast.operators.relational import top_per_group

DEFAULT_TOP_K = 10

# Target average number of query terms per block. A task searches one shard for one block.
BLOCK_TERMS = 50_000

# A posting list is short if it contains at most this fraction of its shard's documents.
SHORT_LIST_FRACTION = 1 / 16

_HIT_SCHEMA = "item_id long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """BM25 in fixed-point arithmetic, so that scores and ties do not depend on summation order."""

    k1_tenths: int = 8
    b_percent: int = 75

    def weight(self, num_docs: int, doc_freq: Column) -> Column:
        """Return a term's inverse document frequency in thousandths. It is never negative."""
        return floor(1000 * ln((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def length_norms(
        self, lengths: Sequence[int], num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return the length normalization factor of each document, in percent."""
        scaled = [
            self.b_percent * length * num_docs // total_terms for length in lengths
        ]
        return 100 - self.b_percent + np.array(scaled, np.int64)

    def saturated(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths of the term's weight."""
        counts = counts.astype(np.int64)
        return 1_000_000_000 * counts // (1000 * counts + self.k1_tenths * norms)


class Postings(NamedTuple):
    """A posting list with ascending ``slots``.

    Each slot scores ``weight`` times its impact, and ``peak`` is the maximum impact.
    """

    slots: np.ndarray
    impacts: np.ndarray
    peak: int
    weight: int = 1

    @property
    def bound(self) -> int:
        """The upper bound on this list's contribution to a document's score."""
        return self.peak * self.weight


class _PostingsCursor:
    """A forward-only cursor over a posting list."""

    def __init__(self, postings: Postings):
        self._slots = memoryview(postings.slots)
        self._impacts = memoryview(postings.impacts)
        self._weight, self._place = postings.weight, 0
        self.slot = self._slots[0]

    def take(self, slot: int) -> int:
        """Advance past ``slot`` and return this list's contribution to its score."""
        if self.slot > slot:
            return 0
        position = bisect_left(self._slots, slot, self._place)
        score = 0
        if position < len(self._slots) and self._slots[position] == slot:
            position, score = position + 1, self._weight * self._impacts[position]
        self._place = position
        self.slot = self._slots[position] if position < len(self._slots) else math.inf
        return score


def _merge_short_postings(short_lists: Sequence[Postings], num_docs: int) -> Postings:
    scores = np.zeros(num_docs, np.int64)
    for postings in short_lists:
        scores[postings.slots] += postings.weight * postings.impacts
    slots = np.flatnonzero(scores)
    return Postings(slots, scores[slots], int(scores.max()))


def _max_score_search(
    lists: Sequence[Postings], k: int, threshold: int
) -> list[tuple[int, int]]:
    """Return (score, slot) for the top k documents above ``threshold``. Ties go to the lower slot.

    Non-essential lists, whose combined upper bound does not exceed the threshold, generate no
    candidates. They are only probed, highest bound first, while a candidate can still exceed it.
    """
    lists = sorted(lists, key=lambda postings: postings.bound)
    cursors = [_PostingsCursor(postings) for postings in lists]
    cumulative_bounds = list(accumulate(postings.bound for postings in lists))
    first_essential, heap = bisect_right(cumulative_bounds, threshold), []
    while (
        slot := min(
            [cursor.slot for cursor in cursors[first_essential:]], default=math.inf
        )
    ) < math.inf:
        score = sum([cursor.take(slot) for cursor in cursors[first_essential:]])
        for idx in reversed(range(first_essential)):
            if score + cumulative_bounds[idx] <= threshold:
                break
            score += cursors[idx].take(slot)
        if score > threshold:
            (heapq.heappush if len(heap) < k else heapq.heapreplace)(
                heap, (score, -slot)
            )
            if len(heap) == k:
                threshold = heap[0][0]
                first_essential = bisect_right(cumulative_bounds, threshold)
    return [(score, -slot) for score, slot in sorted(heap, reverse=True)]


def find_top_slots(
    lists: Sequence[Postings],
    num_docs: int,
    k: int,
    short_fraction: float = SHORT_LIST_FRACTION,
) -> list[tuple[int, int]]:
    """Return (score, slot) for a shard's top k documents with a positive score, highest first."""
    max_short_length = short_fraction * num_docs
    merged = _merge_short_postings(
        [postings for postings in lists if len(postings.slots) <= max_short_length],
        num_docs,
    )
    search_lists = [
        merged,
        *(postings for postings in lists if len(postings.slots) > max_short_length),
    ]
    # Scores only increase, so the k-th largest accumulator is a lower bound on the top k scores.
    lower_bound = (
        int(np.partition(merged.impacts, -k)[-k]) if len(merged.slots) >= k else 1
    )
    return _max_score_search(
        [postings for postings in search_lists if postings.bound], k, lower_bound - 1
    )


def _search_shard(
    rows: pa.Table, bm25: Bm25, num_docs: int, total_terms: int, k: int
) -> Iterator[tuple]:
    """Yield the top k documents of one shard for each query in one block."""
    directory_idx = rows["term"].index(DIRECTORY_TERM).as_py()
    doc_ids = rows["doc_ids"][directory_idx].as_py()
    norms = bm25.length_norms(
        rows["counts"][directory_idx].as_py(), num_docs, total_terms
    )
    lists_by_item = defaultdict(list)
    for slots, counts, queries in zip(
        rows["slots"], rows["counts"], rows["askers"].to_pylist()
    ):
        if queries:
            slots = slots.values.to_numpy()
            impacts = bm25.saturated(counts.values.to_numpy(), norms[slots])
            max_impact = int(impacts.max())
            for query in queries:
                postings = Postings(slots, impacts, max_impact, query["weight"])
                lists_by_item[query["item_id"]].append(postings)
    for item_id, lists in lists_by_item.items():
        for score, slot in find_top_slots(lists, len(doc_ids), k):
            yield item_id, doc_ids[slot], score


def _count_query_terms(queries: DataFrame) -> DataFrame:
    """Return each item's query terms, with their frequencies as ``repeats``."""

    def count_terms(texts: list[bytes], item_ids: list[int | None]) -> Iterator[tuple]:
        tokenized = split_terms(texts)
        for item_id, (start, end) in zip(
            item_ids, pairwise(counts_to_offsets(tokenized.counts))
        ):
            for term, term_freq in Counter(
                tokenized.words[start:end].to_pylist()
            ).items():
                yield item_id, term, term_freq

    distinct_df = queries.select(utf8(), col("item_id").cast("long")).distinct()
    return checkpoint_frame(
        map_texts(distinct_df, count_terms, "item_id long, term binary, repeats long")
    )


def _build_term_requests(
    index: InvertedIndex, terms: DataFrame, bm25: Bm25
) -> DataFrame:
    """Group queries by ``block`` and ``term``, collecting item ids and weights into ``askers``.

    Every block also gets a request for the shard directories.
    """
    doc_freqs_df = (
        index.lists.join(terms.select("term"), "term", "left_semi")
        .groupBy("term")
        .agg(F.sum(size("slots")).alias("holders"))
    )
    num_blocks = max(1, math.ceil(terms.count() / BLOCK_TERMS))
    weight = col("repeats") * bm25.weight(index.documents, col("holders"))
    term_requests_df = (
        terms.join(doc_freqs_df, "term")
        .groupBy(pmod(xxhash64("item_id"), lit(num_blocks)).alias("block"), "term")
        .agg(collect_list(struct("item_id", weight.alias("weight"))).alias("askers"))
    )
    directory_requests_df = terms.sparkSession.range(
        num_blocks, numPartitions=1
    ).select(col("id").alias("block"), lit(DIRECTORY_TERM).alias("term"))
    return checkpoint_frame(
        term_requests_df.unionByName(directory_requests_df, allowMissingColumns=True)
    )


def _rank_documents(
    index: InvertedIndex, terms: DataFrame, k: int, bm25: Bm25
) -> DataFrame:
    schema = arrow_schema(_HIT_SCHEMA)
    corpus_stats = (index.documents, index.total_terms)
    index = index._replace(lists=index.lists_for(terms))

    def search_shard(rows: pa.Table) -> pa.Table:
        return pa.table(
            record_batch(list(_search_shard(rows, bm25, *corpus_stats, k)), schema)
        )

    hits_df = (
        index.lists.join(_build_term_requests(index, terms, bm25), "term")
        .groupBy("shard", "block")
        .applyInArrow(search_shard, _HIT_SCHEMA)
    )
    sort_order = [desc("score"), asc_nulls_last("doc_id")]
    top_hits_df = top_per_group(hits_df, ["item_id"], sort_order, k, "rank")
    return top_hits_df.select("item_id", "rank", "doc_id", "score")


def search_index(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = DEFAULT_TOP_K,
    bm25: Bm25 = Bm25(),
) -> DataFrame:
    """Return the top k hits (``rank``, ``doc_id``, ``score``) per query (``item_id``, ``text``).

    Only positive scores are returned, so a null or empty query, or an empty corpus, gives no rows.
    Terms are weighted by their frequency in the query. Ties are broken by ascending ``doc_id``,
    nulls last. Query rows are deduplicated, and different texts with the same id, including null,
    are merged into one query.
    """
    return _rank_documents(index, _count_query_terms(queries), k, bm25)


def search_documents(
    docs: DataFrame, queries: DataFrame, k: int = DEFAULT_TOP_K, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Build an index of just the query terms and search it as :func:`search_index` does.

    Texts are never truncated. Every row is a document, so duplicate rows produce duplicate hits.
    """
    terms_df = _count_query_terms(queries)
    return _rank_documents(build_index(docs, terms_df), terms_df, k, bm25)
