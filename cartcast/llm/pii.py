"""Detect and redact PII with regex patterns and a skip-chain conditional random field (CRF).

Patterns detect e-mail and IP addresses, card numbers and phone numbers. The CRF adds names, secrets
and account numbers, which can only be identified from context: once a mention follows a cue or
matches part of an e-mail address, skip edges propagate its label to the uncued mentions elsewhere
in the document. Documents are independent, so this is one pass without a shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from cartcast.llm.crf import (
    Crf,
    BeliefPropagation,
    find_evidence,
    fit_crf,
    split_into_blocks,
)
from cartcast.llm.pii_examples import (
    Example,
    split_into_passages,
    generate_synthetic_examples,
)
from cartcast.llm.pii_graph import EDGE_KINDS, TextBatch
from cartcast.llm.pii_patterns import Span
from cartcast.llm.tables import bounded_sample
from cartcast.llm.tasks import text_column, utf8

MAX_TRAINING_DOCS = 2_000
MIN_CONFIDENCE = 0.6

# Passages from a small sample are reused so that every cue is seen often enough in training.
MIN_TRAINING_EXAMPLES = 2_000


def fit_on_examples(examples: Sequence[Example]) -> Crf:
    """Train the CRF on texts fully annotated with ``name``, ``secret`` and ``account`` spans."""
    texts, spans = map(list, zip(*examples))
    batch = TextBatch(texts)
    labels = batch.labels_of(spans)
    candidates = batch.candidates()
    evidence = find_evidence(batch.tokens.cue_features(candidates), labels[candidates])
    nodes, is_entity, edges = batch.graph(evidence.keys)
    features = batch.tokens.features(nodes, is_entity)
    allowed = batch.allowed(nodes)
    return fit_crf(features, allowed, edges, labels[nodes], evidence, len(EDGE_KINDS))


def fit_pii_model(docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> Crf:
    """Train the CRF by injecting synthetic entities throughout up to ``max_docs`` unlabelled texts."""
    sample = [
        row.text
        for row in bounded_sample(docs.select("doc_id", utf8()), max_docs).collect()
    ]
    passages = [
        passage
        for text in _decode_texts(sample)
        for passage in split_into_passages(text)
    ]
    return fit_on_examples(generate_synthetic_examples(passages, MIN_TRAINING_EXAMPLES))


def detect_spans(
    texts: list[str], model: Crf, min_confidence: float
) -> list[list[Span]]:
    """Return each text's pattern spans followed by its predicted spans, ordered by kind and start."""
    batch = TextBatch(texts)
    nodes, is_entity, edges = batch.graph(model.evidence.keys)
    unary = [
        model.unary(
            batch.tokens.features(block_nodes, block_is_entity),
            batch.allowed(block_nodes),
        )
        for block_nodes, block_is_entity in zip(
            split_into_blocks(nodes), split_into_blocks(is_entity)
        )
    ]
    marginals = BeliefPropagation(np.hstack(unary), edges, model.pairwise).marginals()
    labels = marginals.argmax(axis=0) * (marginals.max(axis=0) >= min_confidence)
    predicted_spans = batch.spans_of(nodes, labels)
    return [
        matched + predicted
        for matched, predicted in zip(batch.patterns, predicted_spans)
    ]


def redact_text(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans share a single tag."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _decode_texts(texts: list[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def find_personal_data(
    docs: DataFrame, model: Crf, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (``kind``, ``start``, ``end``) for each input row.

    Offsets are in code points and ``end`` is exclusive. Pattern spans of different kinds may
    overlap, but a predicted span never overlaps another span. A null or empty text has no spans,
    and duplicate rows get the same result. Each text forms a single graph regardless of length, so
    labels can propagate across the whole document.
    """
    spans = text_column(
        lambda texts: detect_spans(_decode_texts(texts), model, min_confidence),
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_personal_data(
    docs: DataFrame, model: Crf, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Replace PII spans in ``text`` with tags, keeping all rows and columns. Nulls stay null."""

    def redact_batch(encoded_texts: list[bytes]) -> list[str | None]:
        texts = _decode_texts(encoded_texts)
        spans_by_doc = detect_spans(texts, model, min_confidence)
        return [
            redact_text(text, spans) if spans else None
            for text, spans in zip(texts, spans_by_doc)
        ]

    return docs.withColumn(
        "text", coalesce(text_column(redact_batch, "string"), "text")
    )
