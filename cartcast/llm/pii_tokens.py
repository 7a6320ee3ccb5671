"""Tokenize a batch of texts into 24-byte records and extract features for the PII model.

A token is a run of letters, digits, underscores and inner hyphens, and may start with an apostrophe
prefix such as "O'B". Text is processed in bounded chunks, and features are hashed only for the
requested tokens, so even a very long text needs little memory beyond its token table.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np

from cartcast.llm.hashing import SpanHashes, combine_hashes
from cartcast.llm.pii_patterns import Span

LOWER = 1
UPPER = 2
DIGIT = 4
JOINER = 8
_ASSIGNS = 16
_TOKEN_CHAR_MASK = LOWER | UPPER | DIGIT | JOINER

# A name's cue also applies to this many capitalised tokens after the name's first token.
NAME_WINDOW = 3

# ``word``, ``gap``: hashes of the lowercased token and of the separator before the next token.
# ``inside``, ``first``: character class bitmasks of the whole token and of its first character.
# ``leads``: the separator is a single space, or a dot and a space after an initial.
# ``assigns``: the separator contains a colon or an equals sign.
_TOKEN_DTYPE = np.dtype(
    [
        ("word", "u8"),
        ("gap", "u4"),
        ("start", "i4"),
        ("end", "i4"),
        ("inside", "u1"),
        ("first", "u1"),
        ("leads", "?"),
        ("assigns", "?"),
    ]
)
_LENGTH_BUCKETS = (2, 3, 5, 8, 16, 32)
_MIN_VALUE_LENGTH = 6
_PIECE_CHARACTERS = 1 << 18
_TOKEN_START_PATTERN = re.compile(r"(?<![\w'’-])\w")

# Two padding tokens between texts keep features from leaking across documents.
_TEXT_SEPARATOR = "\n_\n_\n"


def _character_class(character: str) -> int:
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    symbol_classes = {"_": JOINER, "=": _ASSIGNS, ":": _ASSIGNS}
    return DIGIT if character.isalnum() else symbol_classes.get(character, 0)


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the character class and the lowercase form of each code point."""
    unique_codes = np.flatnonzero(np.bincount(code_points))
    classes = np.zeros(unique_codes[-1] + 1, np.uint8)
    lowercased = np.zeros(unique_codes[-1] + 1, np.uint32)
    classes[unique_codes] = [_character_class(chr(code)) for code in unique_codes]
    lowercased[unique_codes] = [
        ord(chr(code).replace("’", "'").lower()[0]) for code in unique_codes
    ]
    classes = classes.take(code_points)
    lowercased = lowercased.take(code_points)
    hyphens = np.flatnonzero(lowercased == ord("-"))
    apostrophes = np.flatnonzero(lowercased == ord("'"))
    is_inner_hyphen = (classes[hyphens - 1] & _TOKEN_CHAR_MASK > 0) & (
        classes[hyphens + 1] & _TOKEN_CHAR_MASK > 0
    )
    between_capitals = (classes[apostrophes - 1] == UPPER) & (
        classes[apostrophes + 1] == UPPER
    )
    classes[
        apostrophes[
            between_capitals & (classes[apostrophes - 2] & _TOKEN_CHAR_MASK == 0)
        ]
    ] = JOINER
    classes[hyphens[is_inner_hyphen]] = JOINER
    return classes, lowercased


def _tokenize_chunk(chunk: str, offset: int) -> np.ndarray:
    code_points = np.frombuffer(f" {chunk} ".encode("utf-32-le"), "<u4")
    classes, lowercased = _build_character_tables(code_points)
    bounds = np.flatnonzero(np.diff(classes & _TOKEN_CHAR_MASK > 0)) + 1
    starts, ends = bounds[::2], bounds[1::2]
    next_starts = np.append(starts[1:], len(code_points) - 1)
    hashes = SpanHashes(lowercased)
    token_classes, gap_classes = (
        np.bitwise_or.reduceat(classes, bounds).reshape(-1, 2).T
    )
    is_initial = (
        (ends - starts == 1)
        & (token_classes == UPPER)
        & (code_points[ends] == ord("."))
    )

    tokens = np.empty(len(starts), _TOKEN_DTYPE)
    tokens["word"], tokens["gap"] = hashes.of(starts, ends), hashes.of(
        ends, next_starts
    )
    tokens["start"], tokens["end"] = starts + offset - 1, ends + offset - 1
    tokens["inside"], tokens["first"] = token_classes, classes[starts]
    tokens["assigns"] = gap_classes & _ASSIGNS
    tokens["leads"] = (next_starts - ends == 1 + is_initial) & (
        code_points[next_starts - 1] == ord(" ")
    )
    return tokens


def _split_into_chunks(text: str) -> Iterator[tuple[str, int]]:
    """Split a text at token starts, yielding (chunk, offset) pairs."""
    start = 0
    while boundary := _TOKEN_START_PATTERN.search(text, start + _PIECE_CHARACTERS):
        yield text[start : boundary.start()], start
        start = boundary.start()
    yield text[start:], start


class Tokens:
    """The token ``table`` for a concatenated batch of texts, which start at ``offsets``."""

    def __init__(self, texts: list[str]):
        chunks = _split_into_chunks(_TEXT_SEPARATOR.join(["", *texts, ""]))
        self.table = np.concatenate([_tokenize_chunk(*chunk) for chunk in chunks])
        self.offsets = np.cumsum(
            [len(_TEXT_SEPARATOR) + len(text) for text in ["", *texts[:-1]]]
        )

    def lengths(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the character length of each given token (all tokens by default)."""
        return self.table["end"][indices] - self.table["start"][indices]

    def owners(self, indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given token."""
        return np.searchsorted(self.offsets, self.table["start"][indices], "right") - 1

    def touched(self, spans: Iterable[Iterable[Span]]) -> np.ndarray:
        """Return a mask of tokens that overlap any of their text's spans."""
        offsets_and_spans = zip(self.offsets, spans)
        bounds = [
            (offset + span.start, offset + span.end)
            for offset, doc_spans in offsets_and_spans
            for span in doc_spans
        ]
        starts, ends = np.array(bounds, np.int32).reshape(-1, 2).T
        start_indices = np.searchsorted(self.table["end"], starts, "right")
        mask = np.zeros(len(self.table), bool)
        for start_index, end_index in zip(
            start_indices, np.searchsorted(self.table["start"], ends)
        ):
            mask[start_index:end_index] = True
        return mask

    def notable(self) -> np.ndarray:
        """Return a mask of tokens that contain an uppercase letter or digit, or follow ":" or "="."""
        is_assigned = np.roll(self.table["assigns"], 1) & (
            self.table["inside"] != JOINER
        )
        return is_assigned | (self.table["inside"] & (UPPER | DIGIT) > 0)

    def is_capitalised(self, indices: np.ndarray) -> np.ndarray:
        """Return whether each given token starts with an uppercase letter and has no digits."""
        first_classes = self.table["first"][indices]
        token_classes = self.table["inside"][indices]
        return (first_classes == UPPER) & (token_classes & DIGIT == 0)

    def continues_name(self, indices: np.ndarray) -> np.ndarray:
        """Return whether each given token could belong to the same name as the previous token."""
        both_capitalised = self.is_capitalised(indices) & self.is_capitalised(
            indices - 1
        )
        return both_capitalised & self.table["leads"][indices - 1]

    def cue_features(self, indices: np.ndarray) -> np.ndarray:
        """Hash the words before each given token: one row per feature template, 0 if absent."""
        words = self.table["word"]
        gaps = self.table["gap"]
        is_long = self.lengths(indices) >= _MIN_VALUE_LENGTH
        has_digit = self.table["inside"][indices] & DIGIT > 0
        assignment_cues = combine_hashes(0, words[indices - 1]) * (
            is_long & self.table["assigns"][indices - 1]
        )
        features = np.zeros((NAME_WINDOW + 1, 2, len(indices)), np.uint64)
        word_shapes = self.is_capitalised(indices) + 2 * (is_long & has_digit)
        active = np.arange(len(indices))
        for lookback, (unigram_cues, bigram_cues) in enumerate(features):
            head = indices[active] - lookback
            unigram_cues[active] = combine_hashes(
                1, word_shapes[active], gaps[head - 1], words[head - 1]
            )
            bigram_cues[active] = combine_hashes(
                2, unigram_cues[active], words[head - 2]
            )
            active = active[self.continues_name(head)]
        return np.vstack([assignment_cues, *features])

    def features(self, indices: np.ndarray, is_entity: np.ndarray) -> np.ndarray:
        """Return the hashed cue, word shape and context features of the given tokens.

        Context features are zeroed for mentions of an entity that is cued anywhere in its text.
        """
        prev_tokens, tokens, next_tokens = (
            self.table[indices + shift] for shift in (-1, 0, 1)
        )
        word_shape = tokens["inside"], tokens["first"]
        templates = [
            (
                *word_shape,
                np.searchsorted(_LENGTH_BUCKETS, self.lengths(indices), "right"),
            ),
            (*word_shape, prev_tokens["gap"]),
            (*word_shape, tokens["gap"], next_tokens["first"]),
            (tokens["word"],),
        ]
        context_features = [
            combine_hashes(seed, *parts) * ~is_entity
            for seed, parts in enumerate(templates, 4)
        ]
        return np.vstack(
            [
                self.cue_features(indices),
                combine_hashes(3, *word_shape),
                *context_features,
            ]
        )
