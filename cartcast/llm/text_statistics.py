"""Text statistics and the ratio features derived from them for the quality model.

A word is a sequence of characters other than ASCII whitespace (space and U+0009 to U+000D).
"""

import string
from itertools import count

import numpy as np

SYMBOLS = b"#*$%&|<>"

_SPACE = string.whitespace.encode()
_NON_ASCII_STARTS = bytes(range(0xC0, 0x100))
_BYTE_CLASS_MEMBERS = {
    "word_chars": bytes(byte for byte in range(0x80) if byte not in _SPACE)
    + _NON_ASCII_STARTS,
    "n_symbols": SYMBOLS,
    "n_letters": string.ascii_letters.encode() + _NON_ASCII_STARTS,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!?",
    "n_stops": b".,;:",
}
_BYTE_CLASSES = np.array(
    [
        [byte in members for byte in range(256)]
        for members in _BYTE_CLASS_MEMBERS.values()
    ],
    np.int64,
)

COUNTS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_BYTE_CLASS_MEMBERS,
)

# Each feature's numerator and denominator.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
}


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count the words covered by a word trigram that occurs at least twice."""
    n_words = len(word_ids)
    _, bigram_ids = np.unique(
        word_ids[:-2] * n_words + word_ids[1:-1], return_inverse=True
    )
    _, trigram_ids = np.unique(bigram_ids * n_words + word_ids[2:], return_inverse=True)
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    return int(np.minimum(np.diff(repeat_starts, append=n_words), 3).sum())


def _count_text(text: bytes) -> list[int]:
    words = text.split()
    word_to_id: dict[bytes, int] = {}
    word_ids = np.fromiter(
        map(word_to_id.setdefault, words, count()), np.int64, len(words)
    )
    lines = [line for line in text.split(b"\n") if line.strip()]
    class_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    n_dup_lines = len(lines) - len(set(lines))
    return [
        len(words),
        len(word_to_id),
        _count_repeated_words(word_ids),
        len(lines),
        n_dup_lines,
        *class_counts,
    ]


def count_texts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute the exact value of every statistic in ``COUNTS`` for each full text."""
    counts = np.array([_count_text(text) for text in texts], np.int64).reshape(
        -1, len(COUNTS)
    )
    return dict(zip(COUNTS, counts.T))


def feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per ``FEATURES`` entry. 0/0 yields 0."""
    return np.column_stack(
        [
            counts[numer] / np.maximum(counts.get(denom, 1), 1)
            for numer, denom in FEATURES.values()
        ]
    )
