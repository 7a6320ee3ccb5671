"""Write a corpus as bit-packed token files sorted by document id, and read it back.

Tasks stream their files directly to the target, which may be any file system PyArrow supports.
Each task attempt uses unique file names, and Spark commits a ``manifest`` table listing the files
from successful attempts. A lost executor can therefore leave an orphan file, but it is never read.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from cartcast.llm.packed_ids import PackedReader, PackedWriter, bits_needed
from cartcast.llm.tasks import SLICE_BYTES, arrow_schema, record_batch, utf8
from cartcast.llm.tokens import id_bytes, shared_encoder
from cartcast.sources.folders import resolve_arrow_path, qualified

FILE_IDS = 1 << 27
FILE_DOCUMENTS = 1 << 20

_MANIFEST_SCHEMA = "range int, number int, file string, n_documents long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    file_ids: int = FILE_IDS,
) -> None:
    """Write each row's token ids plus ``eos_id`` to a new folder, in ascending ``doc_id`` order.

    Null or empty text produces only the EOS token. Null document ids sort last, and ties are broken
    by a hash of the text. Files roll over at a document boundary once they reach ``file_ids``
    tokens. Fails if the folder already has a manifest; empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    encoder = shared_encoder(spark, tokenizer_file)
    target_uri = qualified(spark, folder)
    bit_width = bits_needed(
        max(eos_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values())
    )
    eos_bytes = id_bytes([eos_id])
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_arrow_path(target_uri)
        rows = (row for batch in batches for row in zip(batch["doc_id"], batch["text"]))
        partition_id = TaskContext.get().partitionId()
        for file_index, first_row in zip(count(), rows):
            name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.bin"
            file_system.create_dir(path)
            with file_system.open_output_stream(f"{path}/{name}") as sink:
                writer, encode = PackedWriter(sink, bit_width), encoder.get().encode
                for doc_id, text in chain([first_row], rows):
                    writer.add(doc_id.as_py(), encode(text.as_py()) + eos_bytes)
                    if writer.n_ids >= file_ids or writer.n_documents >= FILE_DOCUMENTS:
                        break
                writer.finish()
            manifest_row = (
                partition_id,
                file_index,
                name,
                writer.n_documents,
                writer.n_ids,
            )
            yield record_batch([manifest_row], schema)

    # Salt with the input partition id so the sort can spread many identical rows across partitions.
    salted_docs = docs.select("doc_id", utf8(), spark_partition_id().alias("copy"))
    sorted_docs = salted_docs.orderBy(
        asc_nulls_last("doc_id"), xxhash64("text"), "copy"
    )
    preceding_files = Window.orderBy("range", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).select(
        "file",
        zeroifnull(F.sum("n_tokens").over(preceding_files)).alias("start"),
        "n_tokens",
        "n_documents",
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per ``file``, with its ``start`` token offset in the corpus and its counts."""
    return spark.read.parquet(f"{folder}/manifest")


@contextmanager
def open_token_file(folder: str, name: str) -> Iterator[PackedReader]:
    """Open a token file for random access without Spark. ``folder`` is a URL or absolute path."""
    file_system, path = resolve_arrow_path(folder)
    with file_system.open_input_file(f"{path}/{name}") as source:
        yield PackedReader(source)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids``.

    Token ids are encoded as little-endian 32-bit integers.
    """
    source_uri = qualified(spark, folder)
    schema = arrow_schema(_DOCUMENTS_SCHEMA)

    def read_file(name: str, file_offset: int) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        with open_token_file(source_uri, name) as reader:
            for doc_id, doc_offset, token_ids in reader:
                rows.append(
                    (
                        doc_id,
                        file_offset + doc_offset,
                        len(token_ids),
                        token_ids.tobytes(),
                    )
                )
                buffered_bytes += token_ids.nbytes
                if buffered_bytes >= SLICE_BYTES:
                    yield record_batch(rows, schema)
                    rows, buffered_bytes = [], 0
        yield record_batch(rows, schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for manifest_row in batch.to_pylist():
                yield from read_file(manifest_row["file"], manifest_row["start"])

    files = read_manifest(spark, folder).select("file", "start")
    return files.repartitionByRange(max(files.count(), 1), "start").mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )
