"""Persistent storage for an inverted index that is updated incrementally as documents arrive.

Segments store only counts. Weights are computed at search time across all segments, so an index
built in any number of batches ranks exactly like one built at once. Posting lists are partitioned
by term hash, and a search reads only the partitions of its query terms.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from cartcast.llm.inverted_index import (
    TERM_GROUP,
    InvertedIndex,
    build_index,
    term_group,
)
from cartcast.llm.segments import Segment, add_segment, read_segments
from cartcast.operators.relational import union_all
from cartcast.sources.folders import scratch_scope


def add_documents(docs: DataFrame, index_dir: str, batch_id: str) -> bool:
    """Index a batch of documents unless ``batch_id`` already exists. Return whether it was added.

    The operation is idempotent, so an interrupted job can safely be rerun. Existing posting lists
    are not read, and each row is a new document, regardless of its id.
    """
    spark = docs.sparkSession
    if any(segment.batch == batch_id for segment in read_segments(spark, index_dir)):
        return False
    with scratch_scope(spark):
        postings_df, *corpus_stats = build_index(docs)
        grouped_df = postings_df.withColumn(TERM_GROUP, term_group())
        add_segment(Segment(batch_id, grouped_df, corpus_stats), index_dir, TERM_GROUP)
    return True


def open_lexical_index(spark: SparkSession, folder: str) -> InvertedIndex:
    """Open a snapshot of the index with all committed batches. Later batches do not affect it."""
    if not (segments := read_segments(spark, folder)):
        raise FileNotFoundError(f"{folder} holds no finished lexical index")
    postings_df = union_all(
        segment.rows.withColumn(
            "shard", struct(lit(segment_idx).alias("segment"), "shard")
        )
        for segment_idx, segment in enumerate(segments)
    )
    return InvertedIndex(
        postings_df, *map(sum, zip(*(segment.totals for segment in segments)))
    )
