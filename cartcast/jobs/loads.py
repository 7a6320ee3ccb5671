"""Ingest delivered CSV files into typed tables and quarantine malformed records."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from cartcast.operators.skew import repartition_for_skew_join
from cartcast.session import cached
from cartcast.sources.deliveries import (
    accepted_records,
    accepted_schema,
    parse_records,
    rejected_records,
)
from cartcast.sources.schemas import QUARANTINE
from cartcast.sources.stored_table import StoredTable


class LoadedRecords(NamedTuple):
    """All accepted and quarantined records ingested so far for one file kind."""

    accepted: DataFrame
    quarantined: DataFrame


def _exclude_loaded_files(df: DataFrame, table: StoredTable) -> DataFrame:
    return df.join(
        repartition_for_skew_join(table.read().select("file_id").distinct()),
        "file_id",
        "left_anti",
    )


def ingest_files(files: DataFrame, kind: str, output_folder: str) -> LoadedRecords:
    """Append files of one kind to ``accepted`` and ``quarantine`` in ``<output_folder>/<kind>``.

    Each table appends a file's records in a single write and skips files it has already loaded.
    Reruns are therefore idempotent, even after a failure between the two writes.
    """
    spark = files.sparkSession
    folder = f"{output_folder}/{kind}"
    accepted = StoredTable(spark, f"{folder}/accepted", accepted_schema(kind))
    quarantine = StoredTable(spark, f"{folder}/quarantine", QUARANTINE)
    with cached(parse_records(_exclude_loaded_files(files, accepted), kind)) as parsed:
        quarantine.write(_exclude_loaded_files(rejected_records(parsed), quarantine))
        accepted.write(accepted_records(parsed))
    return LoadedRecords(accepted.read(), quarantine.read())
