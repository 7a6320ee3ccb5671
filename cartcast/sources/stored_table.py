"""Merge-on-read Parquet tables that support appends, upserts and deletes without a full rewrite.

Each write creates a new segment folder, which is committed once Spark marks it complete. An
interrupted write therefore leaves the previous version readable, and a retry with the same version
number supersedes the earlier attempt.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from cartcast.operators.relational import first_per_group, union_all
from cartcast.operators.skew import repartition_for_skew_join
from cartcast.sources.buckets import (
    estimate_bucket_count,
    collect_key_hashes,
    find_bucket_paths,
    write_buckets,
)
from cartcast.sources.folders import FolderTracker, is_complete, list_names
from cartcast.sources.tables import create_empty_df


class _Segment(NamedTuple):
    """A folder containing the changes from versions ``since`` through ``version``."""

    version: int
    attempt: int
    since: int

    @property
    def name(self) -> str:
        return f"v-{self.version:010d}-{self.attempt:03d}-{self.since:010d}"


@dataclass(frozen=True)
class StoredTable:
    """A versioned, single-writer table. Writes upsert if ``keys`` is set and append otherwise.

    Compaction is tiered: every ``merge_every`` versions are compacted into one segment, as many of
    those into a larger one, and so on. This keeps both read and write amplification low.
    The writer deletes its own superseded segments after ``retained`` more versions, so readers must
    finish within that time. Large segments are bucketed by ``lookup_by`` for :meth:`lookup`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    lookup_by: str | None = None
    merge_every: int = 16
    retained: int = 16
    _own: FolderTracker = field(
        default_factory=FolderTracker, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version ``before``."""
        return self._current(
            [[self._folder(segment)] for segment in self._live(before)]
        )

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read rows whose ``lookup_by`` value is in ``keys_df``, pruning all other buckets."""
        get_hashes = cache(lambda: collect_key_hashes(keys_df, self.lookup_by))
        paths = [
            find_bucket_paths(self.spark, self._folder(s), get_hashes)
            for s in self._live(before)
        ]
        lookup_keys = repartition_for_skew_join(
            keys_df.select(self.lookup_by).distinct()
        )
        rows = self._current([*filter(None, paths)]).join(
            lookup_keys, self.lookup_by, "left_semi"
        )
        return rows.select(*self.schema.names)

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        deleted: Column | bool = False,
    ) -> DataFrame:
        """Write ``rows`` as ``version`` (the next one by default) and return the persisted rows.

        Keys must be unique within ``rows``. A row where ``deleted`` is true deletes its key.
        """
        if version is None:
            version = max((segment.version + 1 for segment in self._live()), default=0)
        new_folder = self._store(
            rows.withColumn("_deleted", lit(deleted)), version, since=version
        )
        span = 1
        while (version + 1) % (span * self.merge_every) == 0:
            span *= self.merge_every
        to_compact = [s for s in self._live(version + 1) if s.since > version - span]
        folders = [self._folder(segment) for segment in to_compact]
        num_buckets = (
            estimate_bucket_count(self.spark, folders) if self.lookup_by else 1
        )
        if len(to_compact) > 1 or num_buckets > 1:
            compacted = self._merged([[folder] for folder in folders])
            self._store(compacted, version, to_compact[0].since, num_buckets)
            self._own.remove(self.spark, self.expired_folders())
        return self._current([[new_folder]])

    def expired_folders(self) -> list[str]:
        """List folders no retained version needs. The owner must delete those from earlier runs."""
        cutoff = (
            max((segment.version for segment in self._live()), default=0)
            - self.retained
        )
        needed = self._live(before=cutoff)
        return [
            self._folder(s)
            for s in self._started()
            if s.version < cutoff and s not in needed
        ]

    def _folder(self, segment: _Segment) -> str:
        return f"{self.path}/{segment.name}"

    def _started(self) -> list[_Segment]:
        names = (
            name for name in list_names(self.spark, self.path) if name.startswith("v-")
        )
        return sorted(_Segment(*map(int, name.split("-")[1:])) for name in names)

    def _live(self, before: int | None = None) -> list[_Segment]:
        """Return the committed segments that cover each version exactly once, oldest first."""
        live_segments = []
        for segment in reversed(self._started()):
            in_range = before is None or segment.version < before
            if in_range and is_complete(self.spark, self._folder(segment)):
                live_segments.append(segment)
                before = segment.since
        return live_segments[::-1]

    def _store(
        self, rows: DataFrame, version: int, since: int, num_buckets: int = 1
    ) -> str:
        attempts = [
            segment.attempt for segment in self._started() if segment.version == version
        ]
        folder = self._folder(_Segment(version, max(attempts, default=-1) + 1, since))
        if since == 0:
            rows = rows.filter(~col("_deleted"))
        rows = rows.select(*self.schema.names, "_deleted")
        if num_buckets > 1:
            write_buckets(rows, folder, self.lookup_by, num_buckets)
        else:
            rows.write.parquet(folder)
        self._own.add(folder)
        return folder

    def _scan(self, segment_paths: Sequence[list[str]]) -> DataFrame:
        schema = StructType([*self.schema, StructField("_deleted", BooleanType())])
        all_paths = [path for paths in segment_paths for path in paths]
        return self.spark.read.schema(schema).parquet(
            *all_paths, recursiveFileLookup=True
        )

    def _merged(self, segment_paths: Sequence[list[str]]) -> DataFrame:
        if not self.keys or len(segment_paths) == 1:
            return self._scan(segment_paths)
        changes = union_all(
            self._scan([paths]).withColumn("_age", lit(-i))
            for i, paths in enumerate(segment_paths)
        )
        return first_per_group(changes, self.keys, ["_age"]).drop("_age")

    def _current(self, segment_paths: Sequence[list[str]]) -> DataFrame:
        """Build a snapshot from one list of paths per segment, ordered oldest segment first."""
        if not segment_paths:
            return create_empty_df(self.spark, self.schema)
        if not self.keys or len(segment_paths) == 1:
            rows = self._scan(segment_paths)
        else:
            # The oldest segment usually holds most rows, so it bypasses the deduplication window.
            base = self._scan(segment_paths[:1])
            changes = self._scan(segment_paths[1:])
            unchanged = base.join(changes, list(self.keys), "left_anti")
            rows = unchanged.unionByName(self._merged(segment_paths[1:]))
        return rows.filter(~col("_deleted")).select(*self.schema.names)
