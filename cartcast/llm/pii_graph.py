"""Build the skip-chain CRF graph for a batch of texts (Sutton and McCallum, 2004).

Chain edges connect adjacent tokens, and are tight if the tokens could belong to the same name. Skip
edges connect all case-insensitive mentions of a token in a document to one anchor: the first cued
mention, else one in the mailbox (local part) of an e-mail address, else the first mention. This
keeps the edge count linear in the text length. The anchor receives the mean of the other mentions'
messages, so a label propagates reliably however many uncued mentions there are.

Labels can only originate from evidence, so tokens with no short path to any evidence are treated as
background and pruned from the graph.
"""

from typing import NamedTuple

import numpy as np

from cartcast.llm.crf import Graph, split_into_blocks
from cartcast.llm.hashing import combine_hashes
from cartcast.llm.pii_patterns import Span, find_pattern_spans
from cartcast.llm.pii_tokens import LOWER, Tokens

LABELS = ("other", "pattern", "name", "secret", "account")
EDGE_KINDS = TIGHT_CHAIN, LOOSE_CHAIN, SAME_TOKEN, SIMILAR_TOKEN, MAILBOX = range(5)

# Mailboxes that identify a role rather than a person.
ROLE_MAILBOXES = frozenset(
    "admin billing contact hello help info mail news office sales service support team".split()
)

# Lowercase words up to this length get no skip edges, so "may" is not linked to "Mrs. May".
_ORDINARY_WORD_LETTERS = 3

# Mailbox tokens up to this length are treated as initials rather than names.
_INITIALS = 2

# Maximum hops from evidence to a node. Each hop follows a skip edge and then a chain edge.
_CONTEXT_RADIUS = 2

_PATTERN_LABEL = LABELS.index("pattern")


def _find_personal_mailboxes(text: str, spans: list[Span]) -> list[Span]:
    mailboxes = [
        span._replace(end=text.index("@", span.start))
        for span in spans
        if span.kind == "email"
    ]
    return [
        mailbox
        for mailbox in mailboxes
        if text[mailbox.start : mailbox.end].lower() not in ROLE_MAILBOXES
    ]


class TokenGraph(NamedTuple):
    """The token indices of the graph's nodes, a mask of those with a cued mention, and the edges."""

    nodes: np.ndarray
    is_entity: np.ndarray
    edges: Graph


class TextBatch:
    """A batch of tokenized texts and their pattern spans. Tokens in those spans have a fixed label."""

    def __init__(self, texts: list[str]):
        self.tokens = Tokens(texts)
        self.patterns = [find_pattern_spans(text) for text in texts]
        self._fixed = self.tokens.touched(self.patterns)
        mailbox_mask = self.tokens.touched(
            map(_find_personal_mailboxes, texts, self.patterns)
        )
        self._in_mailbox = self._like_names(np.flatnonzero(mailbox_mask))
        self._notable = self.tokens.notable() & ~self._fixed

    def candidates(self) -> np.ndarray:
        """Return the indices of tokens that a cue could mark as entities."""
        return np.flatnonzero(self._notable)

    def allowed(self, nodes: np.ndarray) -> np.ndarray:
        """Return a (label, node) mask of the labels allowed for each node."""
        return (np.arange(len(LABELS)) == _PATTERN_LABEL)[:, None] == self._fixed[nodes]

    def labels_of(self, spans: list[list[Span]]) -> np.ndarray:
        """Convert each text's annotated entity spans into per-token labels."""
        labels = self._fixed * _PATTERN_LABEL
        for label, kind in enumerate(LABELS):
            kind_spans = [
                [span for span in doc_spans if span.kind == kind] for doc_spans in spans
            ]
            labels[self.tokens.touched(kind_spans) & ~self._fixed] = label
        return labels

    def spans_of(self, nodes: np.ndarray, labels: np.ndarray) -> list[list[Span]]:
        """Convert entity labels into spans per text, merging tightly chained tokens of one kind."""
        nodes = nodes[labels > _PATTERN_LABEL]
        labels = labels[labels > _PATTERN_LABEL]
        continues_label = (np.diff(nodes, prepend=0) == 1) & (
            np.diff(labels, prepend=0) == 0
        )
        starts_span = ~(continues_label & self.tokens.continues_name(nodes))
        doc_indices = self.tokens.owners(nodes[starts_span])
        starts = (
            self.tokens.table["start"][nodes[starts_span]]
            - self.tokens.offsets[doc_indices]
        )
        ends = (
            self.tokens.table["end"][nodes[np.roll(starts_span, -1)]]
            - self.tokens.offsets[doc_indices]
        )
        spans: list[list[Span]] = [[] for _ in self.patterns]
        for doc_index, label, start, end in zip(
            doc_indices, labels[starts_span], starts.tolist(), ends.tolist()
        ):
            spans[doc_index].append(Span(LABELS[label], start, end))
        return [
            sorted(doc_spans, key=lambda span: LABELS.index(span.kind))
            for doc_spans in spans
        ]

    def graph(self, evidence_keys: np.ndarray) -> TokenGraph:
        """Build the graph for the batch, given the feature hashes that count as evidence."""
        has_cue = np.zeros(len(self._fixed), bool)
        for block in split_into_blocks(self.candidates()):
            has_cue[block] = np.isin(
                self.tokens.cue_features(block), evidence_keys
            ).any(axis=0)

        is_entity = has_cue.copy()
        linkable = self._linkable()
        is_entity[self._mentions(np.flatnonzero(has_cue & linkable), linkable)] = True
        is_node = is_entity | self._in_mailbox
        for _ in range(_CONTEXT_RADIUS):
            is_node[self._mentions(np.flatnonzero(is_node & linkable), linkable)] = True
            is_free_node = is_node & ~self._fixed
            is_node |= self._notable & (
                np.roll(is_free_node, 1) | np.roll(is_free_node, -1)
            )
        nodes = np.flatnonzero(is_node)
        skip_edges = self._skip_edges(nodes, np.flatnonzero(linkable[nodes]), has_cue)
        edges = Graph(*map(np.hstack, zip(self._chain_edges(nodes), skip_edges)))
        return TokenGraph(nodes, is_entity[nodes], edges)

    def _linkable(self) -> np.ndarray:
        lengths = self.tokens.lengths()
        is_common_word = (self.tokens.table["inside"] == LOWER) & (
            lengths <= _ORDINARY_WORD_LETTERS
        )
        return (lengths > 1) & np.where(self._fixed, self._in_mailbox, ~is_common_word)

    def _identities(self, indices: np.ndarray) -> np.ndarray:
        return combine_hashes(
            0, self.tokens.owners(indices), self.tokens.table["word"][indices]
        )

    def _same_words(self, indices: np.ndarray) -> np.ndarray:
        """Return a mask of tokens in any text that match one of the given tokens, ignoring case."""
        word_hashes = self.tokens.table["word"]
        target_hashes = np.append(
            np.unique(word_hashes[indices]), np.iinfo(np.uint64).max
        )
        return target_hashes[np.searchsorted(target_hashes, word_hashes)] == word_hashes

    def _like_names(self, indices: np.ndarray) -> np.ndarray:
        """Return a mask of the given tokens that could be names.

        Excludes initials and words that also occur in lowercase in the same text, outside patterns.
        """
        is_lowercase_match = (
            self._same_words(indices)
            & ~self._fixed
            & (self.tokens.table["inside"] == LOWER)
        )
        is_common_word = np.isin(
            self._identities(indices),
            self._identities(np.flatnonzero(is_lowercase_match)),
        )
        mask = np.zeros(len(is_lowercase_match), bool)
        mask[indices] = ~is_common_word & (self.tokens.lengths(indices) > _INITIALS)
        return mask

    def _mentions(self, indices: np.ndarray, linkable: np.ndarray) -> np.ndarray:
        """Return the indices of all mentions of the given tokens within the same text.

        Mentions of a mailbox token count only if they are capitalised.
        """
        matches = np.flatnonzero(linkable & self._same_words(indices))
        match_keys = self._identities(matches)
        target_keys = self._identities(indices)
        is_capitalised_match = self.tokens.is_capitalised(matches) & np.isin(
            match_keys, target_keys
        )
        return matches[
            is_capitalised_match
            | np.isin(match_keys, target_keys[~self._fixed[indices]])
        ]

    def _chain_edges(self, nodes: np.ndarray) -> Graph:
        is_free = ~self._fixed[nodes]
        right = (
            np.flatnonzero((np.diff(nodes) == 1) & is_free[1:] & is_free[:-1]).astype(
                np.int32
            )
            + 1
        )
        kinds = np.where(
            self.tokens.continues_name(nodes[right]), TIGHT_CHAIN, LOOSE_CHAIN
        )
        return Graph(
            np.stack([right - 1, right]), kinds.astype("u1"), np.ones(len(right), "f4")
        )

    def _skip_edges(
        self, nodes: np.ndarray, linked: np.ndarray, has_cue: np.ndarray
    ) -> Graph:
        linked = linked[
            np.lexsort([~self._fixed[nodes[linked]], ~has_cue[nodes[linked]]])
        ]
        groups = np.unique_all(self._identities(nodes[linked]))
        endpoints = np.stack(
            [linked[groups.indices][groups.inverse_indices], linked]
        ).astype(np.int32)
        keep_mask = (endpoints[0] != endpoints[1]) & ~self._fixed[nodes[linked]]
        endpoints = endpoints[:, keep_mask]
        num_other_mentions = groups.counts[groups.inverse_indices[keep_mask]] - 1
        same_shape = np.equal(*self.tokens.table["inside"][nodes[endpoints]])
        kinds = np.where(same_shape, SAME_TOKEN, SIMILAR_TOKEN).astype("u1")
        kinds[self._fixed[nodes[endpoints[0]]]] = MAILBOX
        return Graph(endpoints, kinds, 1 / num_other_mentions.astype("f4"))
