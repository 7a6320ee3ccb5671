"""Store the words of many texts in one Arrow array, avoiding a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive span lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


class WordArray(NamedTuple):
    """The flattened ``words`` of a batch of texts, in order, and the word ``counts`` per text."""

    words: pa.LargeBinaryArray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def joined(self, keep_mask: np.ndarray) -> list[bytes]:
        """Filter the words by ``keep_mask`` and join those of each text with single spaces."""
        offsets = counts_to_offsets(keep_mask)[counts_to_offsets(self.counts)]
        word_lists = pa.LargeListArray.from_arrays(
            offsets, self.words.filter(keep_mask)
        )
        return pc.binary_join(
            word_lists, pa.scalar(b" ", pa.large_binary())
        ).to_pylist()


def split_words(texts: list[bytes]) -> WordArray:
    """Split texts on ASCII whitespace."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    in_word = _IS_WORD_BYTE[data]
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(lengths)),
        pa.py_buffer(data[in_word]),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    text_starts = counts_to_offsets(np.array([len(text) + 1 for text in texts]))
    return WordArray(words, np.diff(np.searchsorted(starts, text_starts)))
