"""Tests for periodic run detection against a brute-force search over all periods."""

from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm.periodic_runs import (
    RunRule,
    collapse_periodic_runs,
    find_runs,
    find_periodic_runs,
)
from cartcast.llm.queries import periodic_run_digests
from cartcast.llm.tables import read_corpus_table
from tests.compare import rows
from tests.llm.corpus import documents, sort_rows, generate_text, read_rows, split_words


def brute_force_runs(words, rule=RunRule()):
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(len(words) // rule.min_repeats, 0, -1):
        match_mask = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        spans = np.flatnonzero(np.diff(match_mask)).reshape(-1, 2) + [0, period]
        min_length = max(rule.min_words, rule.min_repeats * period)
        for start, end in spans[np.diff(spans)[:, 0] >= min_length].tolist():
            periods[start, end - start] = period
    return sorted(
        ((*run, period) for run, period in periods.items()), key=lambda run: run[::2]
    )


def reference_digests(doc_id, words):
    runs = brute_force_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    return (
        doc_id,
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *(
            sha256(text.encode()).hexdigest()
            for text in (serialized_runs, collapsed_text)
        ),
    )


NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda inner: st.builds(
        lambda a, b, n: a + b * n + b[:-1], inner, inner, st.integers(1, 5)
    ),
    max_leaves=6,
)


@settings(max_examples=500, deadline=None)
@given(NESTED_REPEATS, st.sampled_from([RunRule(), RunRule(1, 3), RunRule(20, 5)]))
def test_finds_all_nested_runs(symbols, rule):
    runs = find_runs(np.array(symbols, np.int64), rule)
    assert list(map(tuple, runs.tolist())) == brute_force_runs(symbols, rule)


def test_finds_runs_of_many_periods_in_fibonacci_word():
    prev_word, word = [0], [0, 1]
    while len(word) < 3_000:
        prev_word, word = word, word + prev_word
    runs = find_runs(np.array(word), RunRule(1, 3))
    assert len(set(runs[:, 2])) > 9
    assert list(map(tuple, runs.tolist())) == brute_force_runs(word, RunRule(1, 3))


def test_digests_match_brute_force(spark, corpus):
    expected = sort_rows(
        reference_digests(doc_id, split_words(text))
        for doc_id, text in read_rows(corpus)
    )
    assert rows(periodic_run_digests(read_corpus_table(spark, corpus))) == expected


def test_handles_ties_overlaps_and_document_boundaries(spark):
    texts = [
        "x " + "a b " * 6 + "y " + "c " * 6,
        "a " * 7 + "a b " * 4,
        ("go " * 6 + "stop\n") * 4,
        "z z z",
        "z z z",
        "Z z z z z z",
    ]
    actual = rows(periodic_run_digests(documents(spark, enumerate(texts)).coalesce(1)))
    assert actual == [
        reference_digests(doc_id, text.split()) for doc_id, text in enumerate(texts)
    ]
    assert actual[0][1:6] == (2, 1, 12, 2, 6000)
    assert [row[1] for row in actual[1:]] == [2, 5, 0, 0, 0]


def test_detects_very_long_repetition_as_single_run(spark):
    phrase = generate_text(1, 70_001)
    texts = ["intro " + " ".join([phrase] * 5), "la " * 500_000]
    phrase_row, word_row = sorted(
        find_periodic_runs(documents(spark, enumerate(texts))).collect()
    )
    assert phrase_row.runs == [(1, 350_005, 70_001)]
    assert phrase_row.collapsed_text == f"intro {phrase}"
    assert (word_row.runs, word_row.collapsed_text) == ([(0, 500_000, 1)], "la")


def test_collapse_preserves_columns_and_texts_without_runs(spark):
    texts = {1: "buy\tnow " * 9 + "or never", 2: " spaced\n\nout ", 3: None, None: ""}
    docs_df = documents(spark, texts.items())
    collapsed_df = collapse_periodic_runs(docs_df)
    assert collapsed_df.columns == docs_df.columns
    assert rows(collapsed_df) == rows(
        documents(spark, (texts | {1: "buy now or never"}).items())
    )


def test_plan_has_single_python_udf_evaluation_and_no_shuffle(
    spark, small_folder, capsys
):
    periodic_run_digests(read_corpus_table(spark, small_folder)).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_rule_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="three times"):
        RunRule(min_repeats=2)
