"""Tests for substring deduplication against reference SQL that compares every word window."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from cartcast.llm import queries, substrings
from cartcast.session import sql_settings
from tests.compare import rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    run_corpus_sql,
    split_words,
    write_corpus,
)
from tests.test_scale import NO_BROADCASTS


def reference_substring_dedup(docs, window):
    tokenized_docs = [split_words(text) for _, text in docs]
    ngram_positions = {}
    for row, words in enumerate(tokenized_docs):
        for start in range(len(words) - window + 1):
            ngram_positions.setdefault(tuple(words[start : start + window]), []).append(
                (row, start)
            )
    repeated = [
        pos
        for positions in ngram_positions.values()
        if len(positions) > 1
        for pos in positions
    ]
    removed = {(row, start + n) for row, start in repeated for n in range(window)}
    for row, words in enumerate(tokenized_docs):
        remaining_words = [
            word for n, word in enumerate(words) if (row, n) not in removed
        ]
        yield docs[row][0], len(words), len(words) - len(remaining_words), " ".join(
            remaining_words
        )


def test_query_matches_sql(spark, corpus):
    expected = run_corpus_sql(queries.REPEATED_PASSAGES_SQL, corpus)
    assert rows(queries.repeated_passages(spark, corpus)) == expected


@pytest.mark.parametrize(("window", "letters"), [(1, 3000), (5, 6), (13, 2)])
def test_handles_graph_with_many_branches_and_cycles(spark, window, letters):
    rng = Random(window)
    docs = [
        (
            n % 70,
            " ".join(str(rng.randrange(letters)) for _ in range(rng.randint(0, 60))),
        )
        for n in range(80)
    ]
    docs += [(100, "0 1 " * 30), (101, docs[3][1] + " 1 " + docs[4][1]), docs[5]]
    result_df = substrings.remove_repeated_spans(documents(spark, docs), window)
    assert rows(result_df) == sort_rows(reference_substring_dedup(docs, window))


def test_removes_only_repeats_of_at_least_window_length(spark, tmp_path):
    short_text = generate_text(1, 34)
    long_text = generate_text(2, 35)
    docs = [
        (1, f"a {short_text} b {long_text} c"),
        (2, f"d {short_text} e"),
        (3, long_text.replace(" ", "\n\t")),
    ]
    actual = rows(queries.repeated_passages(spark, write_corpus(tmp_path, docs)))
    assert [row[2] for row in actual] == [35, 0, 35]
    assert actual[0][3] == sha256(f"a {short_text} b c".encode()).hexdigest()


def test_long_duplicate_is_compacted_into_few_paths(spark):
    words = generate_text(3, 5000).split()
    docs = [(1, ["a", *words, "b"]), (2, ["c", "d", *words]), (3, [*words[:100], "e"])]
    docs += [(n, generate_text(4, 3000).split()) for n in (4, 5)]
    spans_df = substrings.find_repeated_spans(
        documents(spark, [(n, " ".join(tokens)) for n, tokens in docs])
    )
    *partial_spans, doc4_span, doc5_span = rows(spans_df)
    assert [span[:3] for span in partial_spans] == [
        (1, 1, 5001),
        (2, 2, 5002),
        (3, 0, 100),
    ]
    assert max(span[3] for span in partial_spans) < 20
    assert (doc4_span, doc5_span) == ((4, 0, 3000, 1), (5, 0, 3000, 1))


def test_handles_near_duplicates_and_duplicate_rows(spark):
    rng = Random(5)
    words = generate_text(5, 200).split()
    docs = []
    for n in range(150):
        edited = words[rng.randrange(40) :]
        for _ in range(rng.randrange(6)):
            edited[rng.randrange(len(edited))] = f"edit{rng.randrange(3)}"
        docs.append((n, " ".join(edited)))
    for n in range(200, 260, 3):
        text = generate_text(n, 150)
        docs += [
            (n, text),
            (n, text),
            (n + 1, text),
            (n + 2, " ".join(text.split()[60:90] * 2)),
        ]
    result_df = substrings.remove_repeated_spans(documents(spark, docs))
    assert rows(result_df) == sort_rows(reference_substring_dedup(docs, 35))


def test_bucketed_join_avoids_shuffling_text(spark, capsys):
    docs = [
        (n, f"{generate_text(n, 20)} {generate_text(n % 3, 40)}") for n in range(12)
    ]
    with sql_settings(spark, NO_BROADCASTS):
        result_df = substrings.remove_repeated_spans(documents(spark, docs))
        result_df.explain("formatted")
        assert rows(result_df) == sort_rows(reference_substring_dedup(docs, 35))
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert "Bucketed: true" in plan
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)
    assert not spark.catalog.listTables(pattern="cartcast_*")


def test_duplicate_rows_are_materialized_once_and_preserved_in_output(spark):
    docs = (
        [(1, generate_text(1, 50))] * 400
        + [(None, "too short")] * 3
        + [(0, "too short"), (2, None)]
    )
    docs_df = documents(spark, docs)
    assert rows(substrings._materialize_texts(docs_df).select("copies")) == sort_rows(
        [(1,), (1,), (3,), (400,)]
    )
    assert rows(substrings.remove_repeated_spans(docs_df)) == sort_rows(
        reference_substring_dedup(docs, 35)
    )


def test_hash_collisions_do_not_remove_unique_text(spark, monkeypatch):
    def hash_first_letters(text):
        return np.array([1, *(word[0] ** 7 for word in text.split()), 1], np.uint64)

    monkeypatch.setattr(substrings, "_word_hashes", hash_first_letters)
    docs = [(1, "ax bx cx dx"), (2, "ay by cy dy"), (3, "p q r s"), (4, "p q r t")]
    result_df = substrings.remove_repeated_spans(documents(spark, docs), 3)
    assert rows(result_df) == sort_rows(reference_substring_dedup(docs, 3))
