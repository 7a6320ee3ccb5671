"""Versioned feature matrices: ``features/split=train`` and ``features/split=test`` in a job folder.

A complete snapshot is never overwritten. Later versions go to ``features-1``, ``features-2`` and so
on, and become visible only once complete, so updates are atomic even if a job is interrupted.

Each snapshot also stores its target orders, including those without candidates, and lineage
metadata. A refresh may write a *patch*: an incremental snapshot of a subset of users. Reading it
takes the other users from an earlier full snapshot and applies new product statistics to all rows.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cartcast.operators.features import refresh_product_features
from cartcast.operators.history import TARGET_SPLITS
from cartcast.operators.skew import small_tasks
from cartcast.session import run_concurrently
from cartcast.sources.folders import (
    exists,
    is_complete,
    list_folder_numbers,
    read_text,
    write_new_file,
)
from cartcast.sources.tables import create_empty_df


@dataclass(frozen=True)
class Snapshot:
    """One version of a feature store. Reads are consistent and unaffected by later writes."""

    spark: SparkSession
    folder: str
    number: int

    @property
    def path(self) -> str:
        """The folder of this snapshot."""
        return f"{self.folder}/features" + (f"-{self.number}" if self.number else "")

    def is_complete(self) -> bool:
        """Return whether the root folder and both splits have success markers."""
        suffixes = ["", *(f"/split={split}" for split in TARGET_SPLITS)]
        return all(is_complete(self.spark, self.path + suffix) for suffix in suffixes)

    @cached_property
    def _about(self) -> dict:
        path = f"{self.path}/_about/build.json"
        return (
            json.loads(read_text(self.spark, path)) if exists(self.spark, path) else {}
        )

    @property
    def origin(self) -> dict[str, str]:
        """Lineage metadata describing this snapshot's inputs."""
        return self._about.get("origin", {})

    @property
    def base(self) -> Self | None:
        """The full snapshot that this one patches, or ``None`` if it is not a patch."""
        base_version = self._about.get("base")
        return (
            None
            if base_version is None
            else Snapshot(self.spark, self.folder, base_version)
        )

    def table(self, name: str) -> DataFrame | None:
        """Read an auxiliary table stored with the splits, or return ``None`` if it is missing."""
        path = f"{self.path}/_tables/{name}"
        return self.spark.read.parquet(path) if exists(self.spark, path) else None

    def own_features(self, *splits: str) -> DataFrame:
        """Read the rows in this snapshot's own folder, without merging in its base."""
        folders = [f"{self.path}/split={split}" for split in splits or TARGET_SPLITS]
        df = self.spark.read.option("basePath", self.path).parquet(*folders)
        return df.select("split", *(name for name in df.columns if name != "split"))

    def features(self, *splits: str) -> DataFrame:
        """Read the given splits (both by default), merging a patch with its base."""
        df = self._patched(lambda snapshot: snapshot.own_features(*splits))
        return (
            df
            if self.base is None
            else refresh_product_features(df, self.table("figures"))
        )

    def targets(self, *splits: str) -> DataFrame:
        """Return the ``order_id``, ``user_id`` and ``split`` of the orders to predict."""
        if self.table("targets") is None:
            raise FileNotFoundError(
                f"{self.path} lists no target orders; rebuild the features"
            )
        targets = self._patched(lambda snapshot: snapshot.table("targets"))
        return targets.filter(col("split").isin(*splits or TARGET_SPLITS))

    def candidate_counts(self, *splits: str) -> DataFrame:
        """Return :meth:`targets` with a ``candidates`` count per order, which may be 0."""
        counts = (
            self.features(*splits)
            .groupBy("order_id")
            .agg(count("*").alias("candidates"))
        )
        targets_with_counts = self.targets(*splits).join(counts, "order_id", "left")
        return targets_with_counts.fillna(0, "candidates")

    def _patched(self, read_rows: Callable[[Self], DataFrame]) -> DataFrame:
        if self.base is None:
            return read_rows(self)
        unpatched_rows = read_rows(self.base).join(
            self.table("users"), "user_id", "left_anti"
        )
        return read_rows(self).unionByName(unpatched_rows)


@dataclass(frozen=True)
class FeatureStore:
    """The feature snapshots in a job folder. Supports only one writer at a time."""

    spark: SparkSession
    folder: str

    @property
    def path(self) -> str:
        """The folder of the latest complete snapshot, or of version 0 if there is none."""
        return (self._latest() or Snapshot(self.spark, self.folder, 0)).path

    def is_complete(self) -> bool:
        """Return whether any single snapshot has both splits fully written."""
        return self._latest() is not None

    def split_folder(self, split: str) -> str:
        """Return a split's Parquet folder. For a patch, it contains only the patched users."""
        return f"{self.path}/split={split}"

    def snapshot(self) -> Snapshot:
        """Return the latest complete snapshot."""
        if (latest := self._latest()) is None:
            raise FileNotFoundError(f"{self.folder} holds no complete feature store")
        return latest

    def history(self) -> list[Snapshot]:
        """Return the snapshots that are still readable, oldest first."""
        completed = [snapshot for snapshot in self._builds() if snapshot.is_complete()]
        return [
            snapshot
            for snapshot in completed
            if (snapshot.base or snapshot) in completed
        ]

    def read(self, *splits: str) -> DataFrame:
        """Read the given splits (both by default) from the latest complete snapshot."""
        return self.snapshot().features(*splits)

    def write(
        self,
        candidates: DataFrame,
        origin: Mapping[str, str] | None = None,
        base: Snapshot | None = None,
        **tables: DataFrame,
    ) -> None:
        """Write both splits and the auxiliary ``tables`` as the next snapshot.

        An incomplete write of that version is overwritten. A patch of ``base`` requires the tables
        ``users`` (the users whose rows it replaces) and ``figures`` (the product statistics).
        """
        latest = self._latest()
        path = Snapshot(
            self.spark, self.folder, latest.number + 1 if latest else 0
        ).path
        writer = candidates.write.option("partitionOverwriteMode", "static")
        with small_tasks(candidates):
            writer.parquet(path, mode="overwrite", partitionBy="split")
        run_concurrently(
            self.spark,
            lambda name: tables[name].write.parquet(f"{path}/_tables/{name}"),
            tables,
        )
        metadata = {"origin": dict(origin or {}), "base": base.number if base else None}
        write_new_file(
            self.spark, f"{path}/_about/build.json", json.dumps(metadata, indent=2)
        )
        # An empty append gives each split a _SUCCESS marker, and a schema even if it has no rows.
        empty_df = create_empty_df(self.spark, candidates.drop("split").schema)
        for split in TARGET_SPLITS:
            empty_df.write.parquet(f"{path}/split={split}", mode="append")

    def unused_folders(self) -> list[str]:
        """List older snapshot folders that the current one does not need and can be deleted."""
        current = self.snapshot()
        older = [
            snapshot for snapshot in self._builds() if snapshot.number < current.number
        ]
        return [
            snapshot.path
            for snapshot in older
            if snapshot != current.base and snapshot.is_complete()
        ]

    def _builds(self) -> list[Snapshot]:
        versions = [0, *list_folder_numbers(self.spark, self.folder, "features")]
        return [Snapshot(self.spark, self.folder, version) for version in versions]

    def _latest(self) -> Snapshot | None:
        return next(
            (
                snapshot
                for snapshot in reversed(self._builds())
                if snapshot.is_complete()
            ),
            None,
        )
