"""Skew-resistant exact deduplication, for corpora where one text may account for many rows.

Duplicates are aggregated in three stages: within each task, within each (digest, salt) group, and
finally across the salts of a digest. Every stage compares full texts, so hash collisions do not
affect the result. The corpus is shuffled once; only texts with a repeated digest reach the final
stage.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, sha2, xxhash64

from cartcast.llm.tables import ROW_KEY, checkpoint_frame, select_kept_rows, row_key
from cartcast.llm.tasks import map_texts, utf8

NUM_SALTS = 256

Digest = Callable[[Column], Column]

_SALTED_KEY = ["digest", "salt"]
_LOCAL_AGG_SCHEMA = "text binary, digest long, salt int, keep_id long, group_size long"


def _deduplicate_locally(texts: list[bytes], digests: list, salts: list, doc_ids: list):
    """Yield one row per distinct text in a slice, using the salt of the row with the largest id."""
    indices_by_text: dict[bytes, list[int]] = {}
    for idx, text in enumerate(texts):
        indices_by_text.setdefault(text, []).append(idx)
    for text, indices in indices_by_text.items():
        keep_idx = max(
            indices, key=lambda idx: (doc_ids[idx] is not None, doc_ids[idx] or 0)
        )
        yield text, digests[keep_idx], salts[keep_idx], doc_ids[keep_idx], len(indices)


def _merged(groups_df: DataFrame, *keys: str) -> DataFrame:
    return groups_df.groupBy(*keys, "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _find_candidate_groups(keys_df: DataFrame) -> DataFrame:
    """Return the (digest, salt) groups of every digest that occurs in more than one row."""
    rows_per_digest = F.sum("count").over(Window.partitionBy("digest"))
    counts_df = (
        keys_df.groupBy(*_SALTED_KEY).count().withColumn("rows", rows_per_digest)
    )
    return counts_df.filter(col("rows") > 1).select(*_SALTED_KEY)


def _mark_duplicates(docs: DataFrame, salts: int, digest_fn: Digest) -> DataFrame:
    hashed_df = docs.select(*row_key(), col("doc_id").cast("long"), utf8()).withColumns(
        {
            "digest": digest_fn(col("text")).cast("long"),
            "salt": pmod(xxhash64("doc_id"), lit(salts)).cast("int"),
            "text_sha256": sha2("text", 256),
        }
    )
    keys_df = checkpoint_frame(hashed_df.drop("text"))
    candidates_df = checkpoint_frame(_find_candidate_groups(keys_df))

    local_agg_df = map_texts(
        hashed_df.select("text", *_SALTED_KEY, "doc_id"),
        _deduplicate_locally,
        _LOCAL_AGG_SCHEMA,
    )
    salted_agg_df = _merged(
        local_agg_df.join(candidates_df, _SALTED_KEY, "left_semi"), *_SALTED_KEY
    )
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    groups_df = checkpoint_frame(
        _merged(salted_agg_df.repartition("digest"), "digest").withColumn(
            "collides", has_collision
        )
    )

    # Collision-free digests identify their rows; colliding ones also need the text in the join key.
    collision_free_df = groups_df.filter(~col("collides")).select(
        "digest", "keep_id", "group_size"
    )
    marked_df = keys_df.join(
        candidates_df.join(collision_free_df, "digest"), _SALTED_KEY, "left"
    )
    collisions_df = groups_df.filter("collides").drop("collides")
    if not collisions_df.isEmpty():
        text_matches_df = hashed_df.join(
            candidates_df.join(collisions_df, "digest"), [*_SALTED_KEY, "text"]
        )
        marked_df = marked_df.join(collisions_df, "digest", "left_anti").unionByName(
            text_matches_df.drop("text")
        )

    keep_id = coalesce("keep_id", "doc_id")
    return marked_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
        *ROW_KEY,
    )


def find_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest_fn: Digest = xxhash64
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Among identical texts, the largest id is kept; null and empty texts are treated as identical.
    Null ids rank lowest. Rows with the same id and text all count towards ``group_size`` and share
    one ``kept`` flag. ``digest_fn`` may be any integer function of the text and does not affect the
    result.
    """
    return _mark_duplicates(docs, salts, digest_fn).drop(*ROW_KEY)


def drop_exact_duplicates(docs: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Keep exactly one row per distinct text, choosing the largest id and retaining all columns."""
    return select_kept_rows(docs, _mark_duplicates(docs, salts, xxhash64))
