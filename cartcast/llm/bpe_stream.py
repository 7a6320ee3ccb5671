"""Streaming byte-level BPE transducers: text chunks to token ids, and token id chunks to text.

Appending to a word can only change tokens within a bounded distance of its end, and the merge list
determines that bound (Berglund and van der Merwe, 2023). The encoder therefore emits all earlier
tokens, and its state stays small regardless of text or word length.
"""

import codecs
import json
from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from cartcast.llm.tokens import id_bytes
from cartcast.llm.words import (
    BYTE_LEVEL_PATTERN,
    WordCache,
    WordSplitter,
    byte_alphabet,
)

# Pre-tokenizer patterns known to need at most two characters of lookahead.
_STREAMABLE_PATTERNS = (
    BYTE_LEVEL_PATTERN,
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)

# Combining marks, and Hangul vowels and final consonants, compose with the preceding character.
_COMBINING = regex.compile(r"[\p{M}\u1160-\u11ff]")

_MAX_HELD, _STEM, _TAIL = 64, 3, 2


def compute_required_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Return the number of bytes that must follow a token before further input cannot change it.

    If the right token of a merge can still change, so can the left one. Merges apply in order, so
    this dependency only propagates along chains of increasing rank, and the widest chain sets the
    bound. One byte is added because the last byte read may turn out to end the word.
    """
    spans: dict[str, int] = {}
    seen_tokens: set[str] = set()
    for left, right in merges:
        if left + right in seen_tokens:
            raise ValueError(
                f"The merge list makes {left + right!r} twice or after using it"
            )
        seen_tokens.update((left, right, left + right))
        spans[left] = spans[left + right] = max(
            spans.get(left, 0), spans.get(right, 0) + len(left)
        )
    return max(spans.values(), default=0) + 1


class MergeTable:
    """Merge rules of a byte-level vocabulary, applied to one bounded window of bytes at a time."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list, end_of_word_suffix: str = ""
    ):
        self._inner = [vocabulary[symbol] for symbol in byte_alphabet()]
        self._last = [
            vocabulary[symbol + end_of_word_suffix] for symbol in byte_alphabet()
        ]
        self._ranks = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)
        }
        self._products = [vocabulary[a + b] for a, b in merges]
        self._widths = {token_id: len(token) for token, token_id in vocabulary.items()}
        self.lookahead = compute_required_lookahead(merges)
        self.window = self.lookahead + 2 * max(self._widths.values())

    def _merge(self, ids: list[int]) -> list[int]:
        get_rank = self._ranks.get
        no_merge_rank = len(self._products)
        ranks = [
            *map(get_rank, zip(ids, ids[1:]), repeat(no_merge_rank)),
            no_merge_rank,
        ]
        while (min_rank := min(ranks)) < no_merge_rank:
            index = ranks.index(min_rank)
            del ids[index], ranks[index]
            ids[index] = merged_id = self._products[min_rank]
            if index:
                ranks[index - 1] = get_rank((ids[index - 1], merged_id), no_merge_rank)
            if index + 1 < len(ids):
                ranks[index] = get_rank((merged_id, ids[index + 1]), no_merge_rank)
        return ids

    def stable_prefix(self, word: bytes) -> tuple[list[int], bytes]:
        """Return the stable ids of a partial word and its remaining bytes (less than a window)."""
        stable_ids, start = [], 0
        while start + self.window <= len(word):
            limit = start + self.window - self.lookahead
            for token in self._merge(
                [self._inner[b] for b in word[start : start + self.window]]
            ):
                if start + self._widths[token] > limit:
                    break
                stable_ids.append(token)
                start += self._widths[token]
        return stable_ids, word[start:]

    def finish(self, word: bytes) -> list[int]:
        """Return the token ids of ``word``, treating its last byte as the end of the word."""
        stable_ids, remainder = self.stable_prefix(word)
        symbols = [
            *map(self._inner.__getitem__, remainder[:-1]),
            self._last[remainder[-1]],
        ]
        return stable_ids + self._merge(symbols)


class BpeModel:
    """A byte-level BPE model, loaded from tokenizer JSON and shared by the encoder and decoder."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        unsupported_options = ("dropout", "ignore_merges", "continuing_subword_prefix")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise NotImplementedError("The tokenizer's model is not plain BPE")
        self.words = WordSplitter(spec, Tokenizer.from_str(tokenizer_json).normalizer)
        if self.words.pattern not in _STREAMABLE_PATTERNS:
            raise NotImplementedError(
                "The tokenizer's word pattern may need unbounded lookahead"
            )
        self.longest_special = max(map(len, self.words.special_ids), default=1)

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = MergeTable(
            model["vocab"], pairs, model["end_of_word_suffix"] or ""
        )
        self.word_ids = WordCache(
            lambda word: id_bytes(self.merges.finish(word.encode()))
        )

        # A tokenizer without a decoder outputs its raw tokens, separated by spaces.
        self.separator = b"" if spec["decoder"] else b" "
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(byte_alphabet())}
        decoded = {
            token_id: token.encode()
            for token, token_id in self.words.special_ids.items()
        }
        for token, token_id in model["vocab"].items():
            token_bytes = (
                map(symbol_to_byte.get, token) if spec["decoder"] else token.encode()
            )
            decoded[token_id] = bytes(token_bytes)
        self.spellings = pa.array(
            [
                self.separator + decoded[i] if i in decoded else b""
                for i in range(max(decoded) + 1)
            ]
        )


class StreamEncoder:
    """Incremental encoder that accepts arbitrary text chunks and emits each id once it is stable.

    It buffers a possible special token prefix, a character that may still take combining marks
    (along with any run of such marks), and less than one merge window of the current word.
    """

    def __init__(self, model: BpeModel):
        self._model = model
        self._raw, self._text, self._word = "", "", b""
        self._cluster: list[str] = []

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes."""
        return sum(map(len, [*self._cluster, self._raw, self._text, self._word]))

    def feed(self, chunk: str, final: bool = False) -> np.ndarray:
        """Encode a chunk and return the newly stable ids. ``final`` flushes and resets state."""
        *segments, raw = self._model.words.specials.split(self._raw + chunk)
        parts = []
        for text, special in zip(segments[::2], segments[1::2]):
            parts += [
                *self._push(text, True),
                id_bytes([self._model.words.special_ids[special]]),
            ]
        boundary = safe_end = (
            len(raw) if final else max(len(raw) - self._model.longest_special, 0)
        )
        while boundary and _COMBINING.match(raw, boundary):
            boundary -= 1
        if boundary or final:
            parts += self._push(raw[:boundary], final)
        # Buffer a base character and its combining marks separately to avoid rescanning them.
        if boundary < safe_end:
            self._cluster.append(raw[boundary:safe_end])
        self._raw = raw[safe_end:]
        return np.frombuffer(b"".join(parts), "<i4")

    def _push(self, raw: str, final: bool) -> list[bytes]:
        model, parts = self._model, []
        text = self._text + model.words.normalize("".join([*self._cluster, raw]))
        self._cluster.clear()
        words = model.words.split(text)
        self._text = ""
        if not final and words and text.endswith(words[-1]):
            self._text = words.pop()
            # An apostrophe followed by one letter may be the start of a contraction.
            if words and text[-2:] == words[-1] + self._text:
                self._text = words.pop() + self._text
        if self._word and words:
            parts.append(
                id_bytes(
                    model.merges.finish(self._word + words.pop(0)[_STEM:].encode())
                )
            )
            self._word = b""
        parts += map(model.word_ids.__getitem__, words)

        # The pattern only needs the prefix and suffix of a long partial word to continue matching.
        if len(self._text) > _MAX_HELD:
            middle = self._text[_STEM if self._word else 0 : -_TAIL]
            stable_ids, self._word = model.merges.stable_prefix(
                self._word + middle.encode()
            )
            self._text = self._text[:_STEM] + self._text[-_TAIL:]
            parts.append(id_bytes(stable_ids))
        return parts


class StreamDecoder:
    """Incremental decoder that accepts arbitrary id chunks and emits each character once complete.

    Its state is up to three bytes of an incomplete character, and whether a token has been seen.
    Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, model: BpeModel):
        self._model = model
        self._unfinished, self._started = b"", False

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Decode ids and return the newly completed text. ``final`` flushes and resets state."""
        id_to_bytes = self._model.spellings
        data = self._unfinished
        tokens = id_to_bytes.take(
            ids[(ids >= 0) & (ids < len(id_to_bytes))].astype(np.int32)
        )
        if tokens.total_values_length:
            offset = 0 if self._started else len(self._model.separator)
            data += tokens.buffers()[2][
                offset : tokens.total_values_length
            ].to_pybytes()
            self._started = True
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished, self._started = data[consumed:], self._started and not final
        return text
