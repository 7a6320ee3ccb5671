"""Generate labelled PII training examples by injecting synthetic entities into corpus passages.

A corpus rarely has span labels. Its passages provide the background text, and the injected phrases
introduce an entity once with a cue and then repeat it without one. Decoys (hard negatives) are
repeated in the same way but never cued, so that repetition alone never counts as evidence.
"""

import re
import string
from collections.abc import Iterator, Sequence
from itertools import batched, cycle, islice
from random import Random

from cartcast.llm.pii_patterns import Span

Example = tuple[str, list[Span]]

PASSAGE_WORDS = 250

# Phrases in English, German, French and Spanish that introduce each kind of entity.
CUES = {
    "name": (
        "Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Mrs|Ms|Dr|Miss|Sir|Doctor|Professor|Judge|Officer|Nurse|Dear|"
        "my name is|signed by|written by|Name:|Author:|Patient:|Attn:|Regards,|Sincerely,|"
        "Herr|Frau|mein Name ist|Monsieur|Madame|Mme|je m'appelle|Sr.|Sra.|Señor|Señora|me llamo"
    ).split("|"),
    "secret": "password passwd token secret api_key apikey access_key Passwort contraseña".split(),
    "account": "account number|account no.|passport number|SSN|IBAN|Kontonummer|DNI".split(
        "|"
    ),
}
CUE_VALUE_TEMPLATES = {
    "name": (" {}",),
    "secret": ("={}", " = {}", ' = "{}"', '="{}"', ": {}", ': "{}"', " = '{}'"),
    "account": (" {}", ": {}"),
}
BARE_MENTIONS = ("{}", "{}", "{},", "{}.", "\n{}", ". {}", "({})")
DECOY_MENTIONS = (
    *BARE_MENTIONS,
    "is {}",
    "ist {}",
    "by {}",
    "number {}",
    "note: {}",
    "size = {}",
)

# Uncued mentions next to a capitalised word or a number, which replaces the "*" placeholder.
CROWDED_MENTIONS = (". * {}", "\n* {}", "{}. *", "{}, *", "*, {}", "*. {}", "{}\n*")

# Non-PII capitalised words and numbers, for corpora too small to contain any.
PLAIN_PASSAGES = (
    "The Northern Railway opened on 12 March 1904. Its trains still run from New Harbour.",
    "Dear customer, your password is never stored. Each token costs 25 cents in the United States.",
    "See Chapter 7 and Table 2. The result: 1500 of the 20000 samples were taken in July 2021.",
)

_CUE_PATTERN = "|".join(
    re.escape(cue.lower()) for cues in CUES.values() for cue in cues
)
_ENTITY_HINT_PATTERN = re.compile(rf"\W(?:(?<=@)|(?:{_CUE_PATTERN})(?!\w))")


def split_into_passages(text: str) -> list[str]:
    """Split a text into consecutive passages of up to ``PASSAGE_WORDS`` words."""
    return (
        [" ".join(words) for words in batched(text.split(" "), PASSAGE_WORDS)]
        if text
        else []
    )


def _generate_entity_value(kind: str, rng: Random) -> str:
    def generate_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    if kind == "name":
        first_name, surname = (
            generate_string(string.ascii_lowercase, 3, 9).title() for _ in range(2)
        )
        surname = rng.choice(
            [surname] * 6 + [f"O'{surname}", f"{surname}-{first_name}", surname[:2]]
        )
        initial = f"{rng.choice(string.ascii_uppercase)}."
        return " ".join(
            [
                *rng.choice(
                    [[], [], [first_name], [first_name], [first_name, initial]]
                ),
                surname,
            ]
        )
    if kind == "secret":
        if rng.random() < 0.2:
            return generate_string(string.ascii_lowercase, 8, 20)
        alphabet = rng.choice(
            ["0123456789abcdef", string.ascii_letters + string.digits]
        )
        return generate_string(
            alphabet, *rng.choice([(7, 20), (20, 48)])
        ) + generate_string(string.digits, 1, 1)
    grouped_digits = "-".join(generate_string(string.digits, 2, 4) for _ in range(3))
    return rng.choice(
        [
            grouped_digits,
            generate_string(string.ascii_uppercase, 0, 2)
            + generate_string(string.digits, 7, 20),
        ]
    )


def _generate_phrases(rng: Random) -> Iterator[tuple[str, str, str | None]]:
    """Yield (template, value, kind) for each phrase to inject into one passage."""
    kind = rng.choice(["name", "name", "secret", "account"])
    value = _generate_entity_value(kind, rng)
    cue = rng.choice(CUES[kind])
    if kind == "name" and "'" not in value and rng.random() < 0.15:
        yield "{}@example.org", re.sub("[. ]+", ".", value.lower()), None
    else:
        yield cue + rng.choice(CUE_VALUE_TEMPLATES[kind]), value, kind
    for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
        mention = rng.choice(
            [value, value, value.split()[-1], value.split()[-1].upper()]
        )
        neighbour = rng.choice(
            [*_generate_entity_value("name", rng).split(), str(rng.randrange(2100))]
        )
        yield rng.choice(BARE_MENTIONS + CROWDED_MENTIONS).replace(
            "*", neighbour
        ), mention, kind

    decoy = _generate_entity_value(
        rng.choice(["name", "name", "name", "account", "secret"]), rng
    )
    for _ in range(rng.choice([1, 1, 2, 3, 5, 12])):
        yield rng.choice(DECOY_MENTIONS), rng.choice(
            [decoy] * 3 + [decoy.upper()]
        ), None


def _inject_entities(passage: str, rng: Random) -> Example:
    parts: list[tuple[str, str, str | None]] = [
        ("{}", word, None) for word in passage.split(" ")
    ]
    filler_words = [
        word for word in passage.split() if word.isalpha() and word.islower()
    ] or ["and"]
    for template, value, kind in _generate_phrases(rng):
        # A filler word stops the value from merging with a capitalised word or another phrase.
        template += f" {rng.choice(filler_words)}" if template.endswith("{}") else ""
        parts.insert(rng.randint(0, len(parts)), (template, value, kind))
    text, spans = "", []
    for template, value, kind in parts:
        text += " " if text and template[0] not in ".\n" else ""
        start = len(text) + template.index("{}")
        text += template.format(value)
        if kind:
            spans.append(Span(kind, start, start + len(value)))
    return text, spans


def generate_synthetic_examples(
    passages: Sequence[str], min_examples: int, seed: int = 0
) -> list[Example]:
    """Generate one labelled example per passage, cycling through them to reach ``min_examples``.

    Passages with a cue or an e-mail address are skipped, as their real entities are unlabelled.
    """
    rng = Random(seed)
    clean_passages = [
        text for text in passages if not _ENTITY_HINT_PATTERN.search(f" {text.lower()}")
    ]
    clean_passages += PLAIN_PASSAGES * 10
    return [
        _inject_entities(passage, rng)
        for passage in islice(
            cycle(clean_passages), max(len(clean_passages), min_examples)
        )
    ]
