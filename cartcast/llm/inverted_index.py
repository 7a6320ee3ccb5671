"""An inverted index of a corpus, partitioned into shards of consecutive documents.

Each task indexes its own input into size-bounded shards, so building the index needs no shuffle.
The postings of even the most frequent terms are distributed across the shards.

A term is a maximal sequence of ASCII letters, digits and non-ASCII characters. Only A to Z are
lower-cased.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from cartcast.llm.tables import checkpoint_frame
from cartcast.llm.tasks import arrow_schema, text_slices, utf8
from cartcast.llm.word_arrays import WordArray, counts_to_offsets, split_words

SHARD_BYTES = 16 << 20
MAX_VOCABULARY_BYTES = 8 << 20

# The empty term never occurs in a text, so its row can store a shard's document ids and lengths.
DIRECTORY_TERM = b""

# The partition column and the number of term groups for the posting lists of a stored index.
TERM_GROUP, TERM_GROUPS = "term_group", 64

_SCHEMA = (
    "shard long, term binary, slots array<int>, counts array<int>, doc_ids array<long>"
)
_TERM_OVERHEAD_BYTES = 8

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TO_TERMS = bytes.maketrans(
    _SEPARATORS + string.ascii_uppercase.encode(),
    b" " * len(_SEPARATORS) + string.ascii_lowercase.encode(),
)


def split_terms(texts: list[bytes]) -> WordArray:
    """Tokenize each text into terms, preserving order and duplicates."""
    return split_words([text.translate(_TO_TERMS) for text in texts])


def term_group() -> Column:
    """Hash ``term`` to its group. Group 0 is reserved for directories, which every search reads."""
    bucket = 1 + pmod(xxhash64("term"), lit(TERM_GROUPS - 1))
    return when(col("term") == lit(DIRECTORY_TERM), 0).otherwise(bucket)


class InvertedIndex(NamedTuple):
    """The posting lists of a corpus, its number of documents with terms, and its total term count.

    ``lists`` has one row per ``shard`` and ``term``: the ascending ``slots`` of the documents that
    contain the term, and its term frequencies as ``counts``. The ``DIRECTORY_TERM`` row maps slots
    to ``doc_ids``, also ascending, and stores the document lengths as ``counts``.
    """

    lists: DataFrame
    documents: int
    total_terms: int

    def lists_for(self, terms: DataFrame) -> DataFrame:
        """Return the posting lists, pruning stored groups with neither these terms nor directories."""
        if TERM_GROUP not in self.lists.columns:
            return self.lists
        groups = [row[0] for row in terms.select(term_group()).distinct().collect()]
        return self.lists.filter(col(TERM_GROUP).isin(0, *groups)).drop(TERM_GROUP)


class _ShardBuilder:
    """Accumulates occurrences of the indexed terms and builds the posting lists of one shard."""

    def __init__(self, vocabulary: pa.Array | None):
        self.text_bytes, self._vocabulary = 0, vocabulary
        self._doc_ids: list[int | None] = []
        self._terms = []
        self._owners = []
        self._lengths = []

    def add(self, texts: list[bytes], doc_ids: list[int | None]) -> None:
        tokenized = split_terms(texts)
        non_empty_rows = np.flatnonzero(tokenized.counts)
        terms = tokenized.words
        lengths = tokenized.counts[non_empty_rows]
        doc_indices = np.repeat(
            np.arange(len(non_empty_rows), dtype=np.int32) + len(self._doc_ids), lengths
        )
        if self._vocabulary is not None:
            in_vocabulary = pc.is_in(terms, self._vocabulary)
            terms = terms.filter(in_vocabulary)
            doc_indices = doc_indices[np.asarray(in_vocabulary)]
        self._terms.append(terms)
        self._owners.append(doc_indices)
        self._lengths.append(lengths)
        self._doc_ids += [doc_ids[row] for row in non_empty_rows]
        self.text_bytes += sum(len(texts[row]) for row in non_empty_rows)

    def lists(self, shard_id: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        if not self._doc_ids:
            return
        doc_ids = pa.array(self._doc_ids, pa.int64())
        id_order = pc.sort_indices(doc_ids).to_numpy()
        lengths = np.concatenate(self._lengths)[id_order].astype(np.int32)
        directory = [
            shard_id,
            DIRECTORY_TERM,
            None,
            lengths,
            doc_ids.take(id_order).to_pylist(),
        ]
        yield pa.record_batch([[value] for value in directory], schema)

        terms = pa.concat_arrays(self._terms).dictionary_encode()
        slots = np.argsort(id_order)[np.concatenate(self._owners)]
        occurrences = terms.indices.to_numpy().astype(np.int64) * len(id_order) + slots
        postings, counts = np.unique(occurrences, return_counts=True)
        term_ids, slots = np.divmod(postings, len(id_order))
        offsets = counts_to_offsets(np.bincount(term_ids))
        num_terms = len(terms.dictionary)
        columns = [
            np.full(num_terms, shard_id),
            terms.dictionary.cast(pa.binary()),
            *(
                pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                for values in (slots, counts)
            ),
            pa.nulls(num_terms, schema.field("doc_ids").type),
        ]
        yield pa.record_batch(columns, schema)


def _collect_small_vocabulary(terms: DataFrame | None) -> pa.Array | None:
    """Collect the distinct terms, or return None if not provided or too large to broadcast."""
    if terms is None:
        return None
    vocabulary_df = terms.select("term").distinct()
    size_bytes = vocabulary_df.agg(
        F.sum(length("term") + _TERM_OVERHEAD_BYTES)
    ).first()[0]
    if (size_bytes or 0) > MAX_VOCABULARY_BYTES:
        return None
    return vocabulary_df.toArrow()["term"].combine_chunks().cast(pa.large_binary())


def open_index(lists: DataFrame) -> InvertedIndex:
    """Create an index from stored posting ``lists``, computing its corpus statistics."""
    directories_df = lists.filter(col("term") == lit(DIRECTORY_TERM))
    lengths_df = directories_df.select(explode("counts").alias("length"))
    num_docs, total_terms = lengths_df.agg(
        count("*"), zeroifnull(F.sum("length"))
    ).first()
    return InvertedIndex(lists, num_docs, total_terms)


def build_index(
    docs: DataFrame, terms: DataFrame | None = None, shard_bytes: int = SHARD_BYTES
) -> InvertedIndex:
    """Index every text in full and checkpoint the result to the shared folder.

    Each row is a separate document, regardless of its id. If the query ``terms`` are given and fit
    in ``MAX_VOCABULARY_BYTES``, only their posting lists are kept. Document lengths always include
    all terms. Texts that are null or have no terms are skipped.
    """
    schema = arrow_schema(_SCHEMA)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        _collect_small_vocabulary(terms)
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId() << 32
        builder = _ShardBuilder(vocabulary.value)
        for batch in batches:
            for texts, doc_ids in text_slices(batch.columns):
                builder.add(texts, doc_ids)
                if builder.text_bytes >= shard_bytes:
                    yield from builder.lists(shard_id, schema)
                    shard_id = shard_id + 1
                    builder = _ShardBuilder(vocabulary.value)
        yield from builder.lists(shard_id, schema)

    texts_df = docs.select(utf8(), col("doc_id").cast("long"))
    return open_index(checkpoint_frame(texts_df.mapInArrow(index_partition, _SCHEMA)))
