"""Encode text with the ``tokenizers`` library, caching the token ids of recent words."""

import json
import os
import struct
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cartcast.llm.tasks import PerWorker
from cartcast.llm.words import WordCache, WordSplitter, byte_alphabet

ID_TYPE = np.dtype("<u4")


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def read_tokenizer_json(tokenizer_file: str) -> str:
    """Read a tokenizer's JSON definition. It is broadcast, so executors do not need the file."""
    return Path(tokenizer_file).read_text(encoding="utf-8")


def id_bytes(token_ids: list[int]) -> bytes:
    """Serialize token ids as contiguous ``ID_TYPE`` values."""
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


class TextEncoder:
    """Produces the same ids as ``tokenizers``, without truncation, padding or added special tokens.

    Byte-level tokenizers only merge within words, so the model is called only for uncached words,
    which is several times faster. Other tokenizers fall back to encoding the full text.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        try:
            self._words = WordSplitter(
                json.loads(tokenizer_json), self.tokenizer.normalizer
            )
        except NotImplementedError:
            self._words = None
        tokenize = self.tokenizer.model.tokenize
        alphabet = byte_alphabet()

        def encode_word(word: str) -> bytes:
            if not (word.isascii() and word.isalpha()):
                word = word.encode().decode("latin-1").translate(alphabet)
            return id_bytes([token.id for token in tokenize(word)])

        self._word_ids = WordCache(encode_word)

    def encode(self, text: bytes) -> bytes:
        """Tokenize UTF-8 text and return its token ids serialized with :func:`id_bytes`."""
        splitter = self._words
        decoded = text.decode(errors="replace")
        chunks = []
        if splitter is None:
            return id_bytes(
                self.tokenizer.encode(decoded, add_special_tokens=False).ids
            )
        for part in splitter.specials.split(decoded):
            if part in splitter.special_ids:
                chunks.append(id_bytes([splitter.special_ids[part]]))
            else:
                chunks += map(
                    self._word_ids.__getitem__, splitter.split(splitter.normalize(part))
                )
        return b"".join(chunks)


def shared_encoder(spark: SparkSession, tokenizer_file: str) -> PerWorker[TextEncoder]:
    """Create a lazily built, per-worker encoder for use inside Spark tasks."""
    return PerWorker(spark, TextEncoder, read_tokenizer_json(tokenizer_file))
