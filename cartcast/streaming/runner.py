"""Start streaming queries that write to stored tables with exactly-once semantics.

Each stream stores its checkpoint and tables in one folder and resumes from there on restart. Writes
are idempotent: the batch ID is the table version, so a replayed batch supersedes its earlier
attempt. No stream uses a watermark, so late data is never dropped.
Existing rows are looked up by hash bucket, so a batch reads only the buckets containing its keys.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartcast.session import sql_settings
from cartcast.sources.folders import scratch_scope
from cartcast.sources.schemas import TABLE_SCHEMAS
from cartcast.sources.stored_table import StoredTable

# Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "1 minute"}``.
Trigger = Mapping[str, str | bool]

AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# Maximum files per micro-batch. Splits up a backlog so an interruption loses only one batch of work.
FILES_PER_BATCH = 1_000

# State grows with key cardinality, so keep it on disk in RocksDB unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class MicroBatchConfig(NamedTuple):
    """The micro-batch size limit and trigger for a stream."""

    files_per_batch: int = FILES_PER_BATCH
    trigger: Trigger = AVAILABLE_NOW


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the streaming queries that update it."""

    table: StoredTable
    queries: Sequence[StreamingQuery]

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate, as with ``AVAILABLE_NOW``, then read the table."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        """Stop the queries. Committed batches remain in the table."""
        for query in self.queries:
            query.stop()


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving Parquet files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    reader = reader.options(maxFileAge="36500d", maxFilesPerTrigger=files_per_batch)
    # Use a glob pattern so the path can be either a single file or a folder.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its batch ID."""
    spark = stream.sparkSession

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        # Structured Streaming disables AQE, but joins within a batch need it to split skewed keys.
        aqe_enabled = sql_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        )
        with aqe_enabled, scratch_scope(spark):
            batch_handler(batch, batch_id)

    state_settings = {
        name: spark.conf.get(name, value)
        for name, value in _STATE_STORE_DEFAULTS.items()
    }
    with sql_settings(spark, state_settings):
        return (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(run_batch)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def maintain_aggregate(
    aggregate: DataFrame, keys: Sequence[str], folder: str, trigger: Trigger
) -> LiveTable:
    """Upsert the changed rows of a streaming aggregate after each micro-batch."""
    table = StoredTable(
        aggregate.sparkSession, f"{folder}/table", aggregate.schema, keys
    )
    query = start_foreach_batch(
        aggregate, table.write, f"{folder}/checkpoint", trigger, "update"
    )
    return LiveTable(table, [query])


def build_lookup_table(
    stream: DataFrame, key: str, folder: str, unique: bool = False
) -> StoredTable:
    """Load a stream's available files into a lookup table. Later calls load only new files.

    If ``unique`` is set, rows are upserted by ``key``, so later files replace earlier rows.
    """
    keys = [key] if unique else []
    table = StoredTable(
        stream.sparkSession, f"{folder}/rows", stream.schema, keys, lookup_by=key
    )
    query = start_foreach_batch(
        stream, table.write, f"{folder}/checkpoint", AVAILABLE_NOW
    )
    LiveTable(table, [query]).finish()
    return table
