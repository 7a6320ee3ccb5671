"""Encode and decode a corpus with the streaming BPE transducers, without a shuffle."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from cartcast.llm.bpe_stream import BpeModel, StreamDecoder, StreamEncoder
from cartcast.llm.tasks import PerWorker, map_texts, utf8
from cartcast.llm.tokens import read_tokenizer_json

CHUNK_LENGTH = 1 << 14


def _feed_in_chunks(
    transducer: StreamEncoder | StreamDecoder, sequence: Sequence
) -> Iterator:
    for start in range(0, max(len(sequence), 1), CHUNK_LENGTH):
        stop = start + CHUNK_LENGTH
        yield transducer.feed(sequence[start:stop], final=stop >= len(sequence))


def _encode(model: BpeModel, text: bytes) -> np.ndarray:
    return np.concatenate(
        [*_feed_in_chunks(StreamEncoder(model), text.decode(errors="replace"))]
    )


def _decode(model: BpeModel, ids: np.ndarray | None) -> str:
    return "" if ids is None else "".join(_feed_in_chunks(StreamDecoder(model), ids))


def _per_worker_model(df: DataFrame, tokenizer_file: str) -> PerWorker[BpeModel]:
    return PerWorker(df.sparkSession, BpeModel, read_tokenizer_json(tokenizer_file))


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, matching the tokenizer's output.

    Special tokens are not added, but are recognised if they appear in the text. Null or empty text
    produces no ids, and duplicate rows are encoded independently.
    """
    model = _per_worker_model(docs, tokenizer_file)

    def encode_batch(texts: list[bytes], doc_ids: list) -> Iterator[tuple]:
        return zip(doc_ids, (_encode(model.get(), text) for text in texts))

    return map_texts(
        docs.select(utf8(), "doc_id"), encode_batch, "doc_id long, ids array<int>"
    )


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from ``ids``, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    model = _per_worker_model(encoded, tokenizer_file)

    def decode_batch(id_lists: list, doc_ids: list) -> Iterator[tuple]:
        return zip(doc_ids, (_decode(model.get(), ids) for ids in id_lists))

    return map_texts(
        encoded.select("ids", "doc_id"), decode_batch, "doc_id long, text string"
    )


def round_trip_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``ids`` and the ``decoded`` text."""
    model = _per_worker_model(docs, tokenizer_file)

    def round_trip_batch(texts: list[bytes], doc_ids: list) -> Iterator[tuple]:
        for text, doc_id in zip(texts, doc_ids):
            ids = _encode(model.get(), text)
            yield doc_id, ids, _decode(model.get(), ids)

    schema = "doc_id long, ids array<int>, decoded string"
    return map_texts(docs.select(utf8(), "doc_id"), round_trip_batch, schema)
