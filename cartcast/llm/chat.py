"""Format conversations as token ids with a loss mask.

Each turn's role and text are escaped, encoded separately and wrapped in reserved ids. Message
content therefore cannot inject a marker, and no token crosses a loss mask boundary. The output has
one row per turn, so even very long conversations stay distributed across the cluster.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc_nulls_last,
    call_function,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    length,
    lit,
    sequence,
    size,
    struct,
)

from cartcast.llm.tasks import PerWorker, arrow_schema, map_texts, record_batch, utf8
from cartcast.llm.tokens import ID_TYPE, TextEncoder, read_tokenizer_json
from cartcast.operators.skew import OrderedGroups, find_hot_keys, ordered_groups

_TURN_START, _PROMPT, _REPLY, _TURN_END = range(4)
_DECODED_TURN_SCHEMA = "conv_id long, place long, role string, text string, loss_text string, formatted string"
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``<turn>role<prompt>text</turn>``, or with ``<reply>`` for ``learned_roles``.

    The four markers are assigned the ids following the tokenizer's vocabulary, in field order.
    """

    turn_start: str = "<turn>"
    prompt: str = "<prompt>"
    reply: str = "<reply>"
    turn_end: str = "</turn>"
    learned_roles: tuple[str, ...] = ("assistant",)


class ChatCodec:
    """Encodes and decodes turns. Round trips are exact with a lossless tokenizer (e.g. byte BPE)."""

    def __init__(self, tokenizer_json: str, template: ChatTemplate):
        self._encoder = TextEncoder(tokenizer_json)
        self._learned = template.learned_roles
        self._markers = (
            template.turn_start,
            template.prompt,
            template.reply,
            template.turn_end,
        )
        tokenizer = self._encoder.tokenizer
        self.first_reserved = max(tokenizer.get_vocab().values()) + 1
        specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        patterns = (
            f"{re.escape(s[0])}(?={re.escape(s[1:])})"
            for s in [*self._markers, *specials]
        )
        self._to_escape = re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        """Double backslashes and add one after the first character of each marker or added token."""
        return self._to_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Undo :meth:`escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def assemble(self, role: str, text: str) -> np.ndarray:
        """Encode one turn as token ids, including its markers."""
        role_ids, text_ids = (
            np.frombuffer(self._encoder.encode(self.escape(segment).encode()), ID_TYPE)
            for segment in (role, text)
        )
        marker = _REPLY if role in self._learned else _PROMPT
        start, sep, end = (
            [self.first_reserved + n] for n in (_TURN_START, marker, _TURN_END)
        )
        return np.concatenate([start, role_ids, sep, text_ids, end]).astype(np.int32)

    def loss_mask(self, ids: np.ndarray) -> np.ndarray:
        """Return a mask selecting the reply text tokens in a sequence of complete turns.

        A prefix sum over the markers gives each id's segment index, and thus its preceding marker.
        """
        is_marker = ids >= self.first_reserved
        preceding_marker = ids[is_marker][np.cumsum(is_marker) - 1]
        return (preceding_marker == self.first_reserved + _REPLY) & ~is_marker

    def decode(self, ids: np.ndarray) -> str:
        """Decode ids that contain no markers, leaving the text escaped."""
        return self._encoder.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def segments(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Return each marker paired with the escaped text that follows it."""
        runs = np.split(ids, np.flatnonzero(ids >= self.first_reserved))[1:]
        return [
            (self._markers[run[0] - self.first_reserved], self.decode(run[1:]))
            for run in runs
        ]


def _per_worker_codec(
    df: DataFrame, tokenizer_file: str, template: ChatTemplate
) -> PerWorker:
    tokenizer_json = read_tokenizer_json(tokenizer_file)
    return PerWorker(
        df.sparkSession, lambda source: ChatCodec(source, template), tokenizer_json
    )


def _group_by_conversation(turns: DataFrame, order_by: list) -> OrderedGroups:
    keyed = turns.withColumn(
        "conversation", concat_ws("", col("conv_id").cast("string"))
    )
    return ordered_groups(
        keyed, ["conversation"], order_by, find_hot_keys(keyed, ["conversation"])
    )


def format_conversations(
    conversations: DataFrame,
    tokenizer_file: str,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Encode each turn as a row of ``conv_id``, ``place`` (1-based), ``ids`` and ``loss_mask``.

    Concatenating the ids in ``place`` order gives the full conversation. Rows are ordered by
    ``turn`` with nulls last, then by role and text; duplicates are kept. A null role or text is
    treated as empty, and all rows with a null ``conv_id`` form one conversation.
    """
    worker_codec = _per_worker_codec(conversations, tokenizer_file, template)

    def encode_batch(*columns: list) -> Iterator[tuple]:
        codec = worker_codec.get()
        for text, role, conv_id, position in zip(*columns):
            ids = codec.assemble(
                role.decode(errors="replace"), text.decode(errors="replace")
            )
            yield conv_id, position, ids, codec.loss_mask(ids)

    turns = conversations.select("conv_id", "turn", utf8("role"), utf8())
    numbered = _group_by_conversation(
        turns, [asc_nulls_last("turn"), "role", "text"]
    ).numbered("place")
    schema = "conv_id long, place long, ids array<int>, loss_mask array<boolean>"
    return map_texts(
        numbered.select("text", "role", "conv_id", "place"), encode_batch, schema
    )


def build_training_sequences(turns: DataFrame, max_tokens: int) -> DataFrame:
    """Concatenate formatted turns into rows of ``conv_id``, ``part``, ``ids`` and ``loss_mask``.

    Each conversation is split into parts of exactly ``max_tokens`` ids; the last may be shorter.
    """
    offsets = _group_by_conversation(turns, ["place"]).running_totals(stop=size("ids"))
    start = col("stop") - size("ids")
    limit = lit(max_tokens)
    parts = sequence(
        *(call_function("div", pos, limit) for pos in (start, col("stop") - 1))
    )
    slice_offset = greatest(col("part") * limit - start, lit(0))
    slice_length = (col("part") + 1) * limit - start - slice_offset
    slices = [
        F.slice(name, (slice_offset + 1).cast("int"), slice_length.cast("int")).alias(
            name
        )
        for name in ("ids", "loss_mask")
    ]
    return (
        offsets.withColumn("part", explode(parts))
        .groupBy("conv_id", "part")
        .agg(array_sort(collect_list(struct("place", *slices))).alias("turns"))
        .withColumns({name: flatten(f"turns.{name}") for name in ("ids", "loss_mask")})
        .drop("turns")
    )


def decode_turns(
    turns: DataFrame, tokenizer_file: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode each turn's ids and mask into ``role``, ``text``, ``loss_text`` and ``formatted``."""
    worker_codec = _per_worker_codec(turns, tokenizer_file, template)

    def decode_batch(*columns: list) -> Iterator[tuple]:
        codec = worker_codec.get()
        for ids, mask, conv_id, position in zip(*columns):
            segments = codec.segments(ids)
            escaped = segments[0][1], segments[1][1], codec.decode(ids[mask])
            yield conv_id, position, *map(codec.unescape, escaped), "".join(
                map("".join, segments)
            )

    return map_texts(
        turns.select("ids", "loss_mask", "conv_id", "place"),
        decode_batch,
        _DECODED_TURN_SCHEMA,
    )


def _digest_conversation(conv_id: int | None, turns: Iterator[dict]) -> tuple:
    turns_sha, loss_sha = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for turn in turns:
        turns_sha.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_sha.update(turn["loss_text"].encode())
        n_turns += 1
        loss_chars += len(turn["loss_text"])
        formatted_chars += turn["formatted"]
    return (
        conv_id,
        n_turns,
        turns_sha.hexdigest(),
        loss_chars,
        loss_sha.hexdigest(),
        formatted_chars,
    )


def compute_conversation_digests(decoded_turns: DataFrame) -> DataFrame:
    """Compute the sizes and SHA-256 digests of each conversation's turns and loss text.

    Takes the output of :func:`decode_turns`. Hashing is sequential, so each conversation is
    streamed through a single task without being collected in memory.
    """
    schema = arrow_schema(_DIGEST_SCHEMA)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (turn for batch in batches for turn in batch.to_pylist())
        digests = (
            _digest_conversation(*group)
            for group in groupby(turns, itemgetter("conv_id"))
        )
        return (record_batch(rows, schema) for rows in batched(digests, 4096))

    with_lengths = decoded_turns.withColumn("formatted", length("formatted"))
    sorted_turns = with_lengths.repartition("conv_id").sortWithinPartitions(
        "conv_id", "place"
    )
    return sorted_turns.mapInArrow(digest_partition, _DIGEST_SCHEMA)
