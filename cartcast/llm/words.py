"""Normalization and pre-tokenization for a byte-level BPE tokenizer, plus a cache for BPE results."""

import re
from collections.abc import Callable

import regex
from tokenizers import Regex, pre_tokenizers
from tokenizers.normalizers import Normalizer

CACHED_WORDS = 600_000
MAX_CACHED_LENGTH = 32

# Default regex for a byte-level pre-tokenizer, used when the spec does not define one.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Latin letters and common punctuation are already NFC and stable across Unicode versions, so they
# can use Python's faster string functions. Other text uses the tokenizer library's Unicode tables.
_LATIN = "".join(map(chr, [*range(0x300), *range(0x2010, 0x205F)]))
_NON_LATIN_PATTERN = re.compile(f"[^{re.escape(_LATIN)}]")
_CHARACTER_CLASS = r"\\p\{\w+\}|\\[sS]"


def byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise a code point from U+0100 up."""
    fallback = iter(range(0x100, 0x200))
    return [
        chr(b if chr(b).isprintable() and b != 0x20 else next(fallback))
        for b in range(0x100)
    ]


def _is_latin(text: str) -> bool:
    return text.isascii() or not _NON_LATIN_PATTERN.search(text)


def _latin_pattern(pattern: str) -> re.Pattern:
    """Compile the pattern with each Unicode character class restricted to its Latin characters."""

    def expand_class(match: re.Match) -> str:
        return re.escape("".join(regex.findall(match[0], _LATIN)))

    def to_character_set(match: re.Match) -> str:
        expanded = re.sub(_CHARACTER_CLASS, expand_class, match[0])
        return expanded if match[0].startswith("[") else f"[{expanded}]"

    return re.compile(
        re.sub(rf"\[[^]]*\]|{_CHARACTER_CLASS}", to_character_set, pattern)
    )


def _steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _word_pattern(pre_tokenizer: dict | None) -> str:
    match _steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise NotImplementedError(
        "The tokenizer does not split by one pattern into byte-level words"
    )


class WordSplitter:
    """Matches special tokens, normalizes and pre-tokenizes text according to a tokenizer ``spec``."""

    def __init__(self, spec: dict, normalizer: Normalizer | None):
        self.pattern = pattern = _word_pattern(spec["pre_tokenizer"])
        self._latin_words = _latin_pattern(pattern)
        self._normalizer = normalizer
        self._any_words = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

        steps = _steps(spec["normalizer"], "normalizers")
        supported_steps = [{"type": "NFC"}, {"type": "Lowercase"}]
        if not self.split(" "):
            supported_steps.append(
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
            )
        options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(step not in supported_steps for step in steps):
            raise NotImplementedError(
                "The tokenizer does more than NFC and lower-casing"
            )
        if any(token[option] for token in spec["added_tokens"] for option in options):
            raise NotImplementedError(
                "The tokenizer's added tokens depend on their surroundings"
            )
        self._lowers = {"type": "Lowercase"} in steps

        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def normalize(self, text: str) -> str:
        """Normalize the text. Whitespace that splitting discards may be left uncollapsed."""
        if self._normalizer is None or _is_latin(text):
            return text.lower() if self._lowers else text
        return self._normalizer.normalize_str(text)

    def split(self, text: str) -> list[str]:
        """Split normalized text into words. BPE merges never cross word boundaries."""
        if _is_latin(text):
            return self._latin_words.findall(text)
        return [word for word, _ in self._any_words.pre_tokenize_str(text)]


class WordCache(dict):
    """Bounded cache that computes a word's value on a miss and stores only short words.

    When full, it evicts the newest quarter of its entries, as frequent words tend to be seen first.
    """

    def __init__(self, compute: Callable[[str], bytes], capacity: int = CACHED_WORDS):
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, word: str) -> bytes:
        value = self._compute(word)
        if len(word) <= MAX_CACHED_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4):
                    self.popitem()
            self[word] = value
        return value
