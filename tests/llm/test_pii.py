"""Tests for PII patterns against plain regexes, and the CRF against exact inference and examples.

All names, addresses, numbers and credentials here are synthetic test data.
"""

import re
import tracemalloc
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm import crf, pii, pii_tokens, queries
from cartcast.llm.crf import Graph, BeliefPropagation
from cartcast.llm.pii_examples import generate_synthetic_examples
from cartcast.llm.pii_graph import SAME_TOKEN
from cartcast.llm.pii_patterns import Span, find_pattern_spans
from tests.compare import rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_rows,
)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    luhn_digits = "".join(str(digit * (1 + i % 2)) for i, digit in enumerate(digits))
    return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model():
    return pii.fit_on_examples(
        generate_synthetic_examples([generate_text(n, 25) for n in range(2000)], 2000)
    )


def redact(model, text):
    return pii.redact_text(text, pii.detect_spans([text], model, pii.MIN_CONFIDENCE)[0])


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- (é1", "b.c", "0255.", "256", "1.2.", "4111 1111", "1111"]
        )
    )
)
def test_pattern_spans_match_reference_regexes(parts):
    text = "".join(parts) * 2
    assert find_pattern_spans(text) == reference_spans(text)


def test_long_alphanumeric_runs_are_searched_in_linear_time():
    text = (
        "a" * 10**6 + " " + "7" * 10**5 + " @x.y " * 10**4 + "0" * 5000 + ".1.2.3 a@b.c"
    )
    assert [span.kind for span in find_pattern_spans(text)] == ["email", "ip"]


def test_query_reports_all_pattern_spans(spark, corpus):
    expected = []
    for doc_id, text in read_rows(corpus):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    actual = rows(queries.personal_data(spark, corpus))
    crf_span_pattern = r",?(name|secret|account):\d+:\d+"
    assert [
        (*row[:-1], re.sub(crf_span_pattern, "", row[-1])) for row in actual
    ] == sort_rows(expected)


def test_belief_propagation_is_exact_on_tree_and_approximate_on_cyclic_graph():
    rng = np.random.default_rng(0)
    unary = rng.normal(size=(3, 5))
    pairwise = rng.normal(size=(2, 3, 3)) / 2
    tree = [(0, 1, 0), (1, 2, 1), (1, 3, 0), (3, 4, 1)]
    for edges, tolerance in [(tree, 1e-12), ([*tree, (0, 4, 1)], 0.03)]:
        label_weights = np.zeros_like(unary)
        pair_weights = np.zeros_like(pairwise)
        for labels in product(range(3), repeat=5):
            pair_indices = tuple(
                zip(*((kind, labels[a], labels[b]) for a, b, kind in edges))
            )
            weight = np.exp(
                unary[labels, range(5)].sum() + pairwise[pair_indices].sum()
            )
            label_weights[labels, range(5)] += weight
            np.add.at(pair_weights, pair_indices, weight)
        edge_array = np.array(edges).T
        normalizer = label_weights[:, 0].sum()
        inference = BeliefPropagation(
            unary, Graph(edge_array[:2], edge_array[2], np.ones(len(edges))), pairwise
        )
        np.testing.assert_allclose(
            inference.marginals(), label_weights / normalizer, atol=tolerance
        )
        np.testing.assert_allclose(
            inference.pair_counts(), pair_weights / normalizer, atol=tolerance
        )


def test_skip_edges_propagate_labels_to_distant_mentions(model):
    filler = generate_text(5000, 300)
    text = f"ask Dr. Amara Okafor now. {filler} Okafor replied. {filler} thank OKAFOR in Lisbon"
    assert redact(model, text) == re.sub("(?i)(amara )?okafor", "[NAME]", text)
    assert "[" not in redact(model, text.replace("Dr.", "the"))
    chain_only = (
        model.pairwise * (np.arange(len(model.pairwise)) < SAME_TOKEN)[:, None, None]
    )
    assert redact(model._replace(pairwise=chain_only), text).count("[NAME]") == 1


@pytest.mark.parametrize("mentions", [1, 50, 1_000])
@pytest.mark.parametrize("cue_at", [0, 0.5, 1])
def test_redacts_all_mentions_regardless_of_cue_position(model, mentions, cue_at):
    templates = [
        "then Okafor spoke.",
        "Later Okafor left.",
        "Okafor, Lisbon said.",
        "ask Okafor.",
    ]
    sentences = [templates[n % 4] for n in range(mentions)]
    sentences.insert(int(cue_at * mentions), "we met Dr. Okafor there.")
    text = " ".join(sentences)
    assert redact(model, text) == text.replace("Okafor", "[NAME]")


@pytest.mark.parametrize(
    "marked",
    [
        "Dr. <Kim> called. Later <Kim> wrote back and <Kim> left.",
        "ask Mrs. <Li> today, as <Li> may leave",
        "we saw Mr. <O'Brien> and took <O’Brien>'s coat",
        "a letter from Mr. <John F. Kennedy> that <Kennedy> never sent, see part F of it",
        "Mrs. <May> may come",
        "write to <amara.okafor@example.org> if <Okafor> is away",
        "ask <kim@example.org> or <the.crew@example.org>. The reply of <Kim> is the last",
        "write to <info@london.example> about London, or see Info there",
    ],
)
def test_detects_short_and_compound_names_without_treating_domains_as_names(
    model, marked
):
    expected = re.sub(
        "<.*?>", lambda match: "[EMAIL]" if "@" in match[0] else "[NAME]", marked
    )
    assert redact(model, re.sub("[<>]", "", marked)) == expected


# Hand-written, independently of the training example generator. Some entities have no context cue.
ANNOTATED_TEXT = """
The ward round was led by Dr. <Priya Raman>, and <Raman> signed the discharge note at noon.
Dear <Tomasz>, thank you for the parcel. It reached Leeds on Friday.
Patient: <Helen Marsh-Whitby>, born in Dover, reports a mild cough.
Hi, my name is <Joao> and I cannot log in since Tuesday.
The lease was signed by <Marta Lindqvist> and witnessed by <Owen Pryce>.
According to Professor <Ng>, the bridge is safe. <Ng> inspected it in 2019.
Mrs <D'Arcy> has moved to Flat 4. Please forward <D'Arcy>'s post.
Sehr geehrte Frau <Öztürk>, Ihr Paket liegt im Lager.
Nous avons reçu Madame <Lefèvre> à Lyon hier soir.
Hola, me llamo <Lucía Ferrer> y vivo en Valencia.
<Barnaby Holt> scored twice before half time.
Officer <J. R. Mbeki> filed the report, although <MBEKI> was off duty.
The staging password: <correcthorse> should be rotated, as <correcthorse> has leaked.
export TOKEN=<tk7Qm2xV9pLr> and restart the service on port 8080
{"api_key": "<zz91-made-up-4410>", "retries": 3}
The wifi code is <plum4tree88> until Monday.
Please refund account number <40417735>; the statement for <40417735> is attached.
Her passport number: <X1234567> expires in March 2031.
IBAN <XX00123456781234567890> belongs to the Harbour Trust.
The Northern Line closes at 23:30 on Sunday. See Table 12 for the 2024 figures.
""".strip().splitlines()


def test_recall_and_precision_on_hand_written_sentences(model):
    expected = {
        (line, match.start() - 2 * n, match.end() - 2 * n - 2)
        for line, text in enumerate(ANNOTATED_TEXT)
        for n, match in enumerate(re.finditer("<.*?>", text))
    }
    texts = [re.sub("[<>]", "", text) for text in ANNOTATED_TEXT]
    spans_by_line = pii.detect_spans(texts, model, pii.MIN_CONFIDENCE)
    predicted = {
        (line, *span[1:]) for line, spans in enumerate(spans_by_line) for span in spans
    }
    assert len(predicted & expected) >= 0.85 * len(expected)
    assert len(predicted & expected) >= 0.95 * len(predicted)


@pytest.mark.parametrize("body", ["prose", "numbers"])
def test_processes_very_long_text_as_single_graph_in_bounded_memory(model, body):
    numbers = " ".join(str(n * 7919 % 1000) for n in range(10_000))
    filler = (generate_text(1, 6_000) if body == "prose" else numbers) + " "
    text = f"so Okafor wrote {filler * 125} signed by Amara Okafor"
    tracemalloc.start()
    (spans,) = pii.detect_spans([text], model, pii.MIN_CONFIDENCE)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [text[start:end] for _, start, end in spans] == ["Okafor", "Amara Okafor"]
    assert len(text) > 4_800_000 and peak_bytes < 25 * len(text)


def test_spans_are_independent_of_chunk_and_block_size(model, monkeypatch):
    text = re.sub("[<>]", "", " ".join(ANNOTATED_TEXT))
    expected = redact(model, text)
    monkeypatch.setattr(crf, "BLOCK", 3)
    monkeypatch.setattr(pii_tokens, "_PIECE_CHARACTERS", 5)
    assert redact(model, text) == expected and expected.count("[") > 20


def test_training_uses_full_text_of_up_to_max_docs_documents(spark, monkeypatch):
    monkeypatch.setattr(
        pii, "fit_on_examples", lambda examples: [text for text, _ in examples]
    )
    docs_df = documents(
        spark, [(n, f"{generate_text(n, 300)} last_{n}") for n in range(2_500)]
    )
    for max_docs in (100, 2_500):
        training_text = " ".join(pii.fit_pii_model(docs_df, max_docs))
        assert len(set(re.findall(r"last_\d+", training_text))) == max_docs


def test_secret_and_account_detection_requires_context(model):
    text = 'api_key = "9f8e7d6c5b4a3f2e" so send 9f8e7d6c5b4a3f2e not 0a1b2c3d4e5f, SSN 123-45-6789'
    expected = 'api_key = "[SECRET]" so send [SECRET] not 0a1b2c3d4e5f, SSN [ACCOUNT]'
    assert redact(model, text) == expected


def test_recall_and_precision_on_held_out_examples(model):
    examples = generate_synthetic_examples(
        [generate_text(n, 60) for n in range(2000, 2300)], 300, seed=9
    )
    spans_by_doc = pii.detect_spans(
        [text for text, _ in examples], model, pii.MIN_CONFIDENCE
    )
    predicted = {
        (n, span)
        for n, spans in enumerate(spans_by_doc)
        for span in spans
        if span.kind not in RULES
    }
    expected = {(n, span) for n, (_, spans) in enumerate(examples) for span in spans}
    assert len(predicted & expected) > 0.85 * len(predicted)
    assert len(predicted & expected) > 0.8 * len(expected)


def test_batched_detection_matches_per_document_detection(model):
    texts = [
        "my name is",
        "Okafor is here",
        "Mrs. Okafor",
        "",
        "password=",
        "a1b2c3d4e5f6",
    ]
    unbatched = [pii.detect_spans([text], model, 0.6)[0] for text in texts]
    assert (
        pii.detect_spans(texts, model, 0.6)
        == unbatched
        == [[], [], [("name", 5, 11)], [], [], []]
    )


def test_redaction_preserves_non_pii_text_and_other_columns(spark, model):
    clean_rows = [
        *EDGE_CASE_ROWS,
        (30, "Echo " * 500),
        (31, "5927243074273351 and " * 50),
    ]
    pii_row = (
        40,
        "🙂 mail jo@mail.example.com or +1 (555) 010-2233 at 10.0.0.1, not 10.0.0.256",
    )
    redacted_row = (40, "🙂 mail [EMAIL] or [PHONE] at [IP], not 10.0.0.256")
    result_df = pii.redact_personal_data(
        documents(spark, [*clean_rows, pii_row]), model
    )
    assert rows(result_df) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in [*clean_rows, redacted_row]
    )


def test_overlapping_spans_are_merged_into_one_tag():
    assert (
        pii.redact_text("abcdefg", [Span("ip", 3, 6), Span("phone", 1, 4)])
        == "a[PHONE]g"
    )
