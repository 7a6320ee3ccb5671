"""Tests that BM25 search with pruning returns the same ranking as exhaustive scoring."""

import math
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, size

from cartcast.llm import inverted_index, lexical_search, queries
from cartcast.llm.inverted_index import build_index, open_index
from cartcast.llm.lexical_search import (
    Bm25,
    Postings,
    search_documents,
    search_index,
    find_top_slots,
)
from cartcast.llm.tables import read_corpus_table
from cartcast.session import sql_settings
from tests.compare import assert_same_table, rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_rows,
)

EDGE_CASE_QUERIES = [
    (1, None),
    (2, ""),
    (3, "?!"),
    (4, "unheard-of"),
    (5, "ONE, two; words words"),
    (5, "ONE, two; words words"),
    (6, generate_text(9, 70)),
    (7, "ΟΔΟΣ οδος İSTANBUL 漢字 it's"),
    (8, "again"),
    (8, "line"),
    (None, generate_text(15, 30)),
    (-9, "x" * 20_000),
    (2**62, generate_text(3, 20_000)),
]


def count_terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def brute_force_bm25(docs, query_rows, k=10, k1=8, b=75):
    docs = [(doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))]
    total_terms = sum(terms.total() for _, terms in docs)
    doc_freqs = Counter(term for _, terms in docs for term in terms)

    def score(terms, query_terms):
        length_norm = 100 - b + b * terms.total() * len(docs) // total_terms
        return sum(
            query_freq
            * math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * terms[term] // (1000 * terms[term] + k1 * length_norm))
            for term, query_freq in query_terms.items()
            if term in terms
        )

    ranked = []
    for item_id in {item_id for item_id, _ in query_rows}:
        query_terms = sum(
            (
                count_terms(text)
                for query_id, text in set(query_rows)
                if query_id == item_id
            ),
            Counter(),
        )
        top_k = sort_rows(
            (-score(terms, query_terms), doc_id) for doc_id, terms in docs
        )[:k]
        ranked += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sort_rows(ranked)


def items(spark, query_rows):
    return documents(spark, query_rows).withColumnsRenamed(
        {"doc_id": "item_id", "kept": "term"}
    )


def postings(impacts_by_slot, weight=1):
    slots, impacts = np.array(sorted(impacts_by_slot.items())).T.copy()
    return Postings(slots, impacts, int(impacts.max()), weight)


POSTING_LISTS = st.builds(
    postings,
    st.dictionaries(st.integers(0, 39), st.integers(0, 3), min_size=1),
    st.integers(0, 4),
)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(POSTING_LISTS, max_size=8),
    st.integers(1, 6),
    st.sampled_from([0, 0.1, 0.3, 1]),
)
def test_top_k_is_independent_of_short_long_list_split(
    posting_lists, k, short_fraction
):
    scores = Counter()
    for posting_list in posting_lists:
        scores.update(
            dict(
                zip(
                    posting_list.slots.tolist(),
                    (posting_list.weight * posting_list.impacts).tolist(),
                )
            )
        )
    top_k = sorted((-score, slot) for slot, score in scores.items() if score)[:k]
    assert find_top_slots(posting_lists, 40, k, short_fraction) == [
        (-neg_score, slot) for neg_score, slot in top_k
    ]


def test_skips_long_posting_lists_once_accumulators_set_score_threshold():
    common = [postings(dict.fromkeys(range(start, 10_000, 2), 1)) for start in (0, 1)]
    rare = postings({slot: slot for slot in range(100, 10_000, 500)}, weight=5)
    cursor_cls = lexical_search._PostingsCursor
    with patch.object(
        cursor_cls, "take", autospec=True, side_effect=cursor_cls.take
    ) as take_spy:
        top_k = find_top_slots([*common, rare], 10_000, 3)
    assert top_k == [(5 * slot + 1, slot) for slot in (9600, 9100, 8600)]
    assert take_spy.call_count < 40


def test_query_matches_sql_and_brute_force(spark, small_folder):
    result_df = queries.benchmark_matches(spark, small_folder)
    assert_same_table(result_df, run_sql(queries.BENCHMARK_MATCHES_SQL, small_folder))
    query_rows = read_rows(small_folder, "item_id", "text", table="benchmark")
    assert rows(result_df) == brute_force_bm25(read_rows(small_folder), query_rows)


def test_edge_case_queries_match_brute_force(spark, corpus):
    result_df = search_documents(
        read_corpus_table(spark, corpus), items(spark, EDGE_CASE_QUERIES)
    )
    assert rows(result_df) == brute_force_bm25(read_rows(corpus), EDGE_CASE_QUERIES)


def test_empty_query_set_returns_no_rows(spark):
    result_df = search_documents(documents(spark, EDGE_CASE_ROWS), items(spark, []))
    assert result_df.collect() == []
    assert [data_type for _, data_type in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]


def test_query_set_too_large_to_broadcast_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(inverted_index, "MAX_VOCABULARY_BYTES", 100)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 1_000)
    result_df = search_documents(
        documents(spark, EDGE_CASE_ROWS), items(spark, EDGE_CASE_QUERIES)
    )
    assert rows(result_df) == brute_force_bm25(EDGE_CASE_ROWS, EDGE_CASE_QUERIES)


@pytest.mark.parametrize(("k", "k1", "b"), [(10, 8, 75), (3, 12, 0)])
def test_breaks_ties_between_duplicates_across_stored_index_shards(
    spark, tmp_path, k, k1, b
):
    docs = [
        (n * 37 % 300, generate_text(0 if n % 3 == 0 else n, 40)) for n in range(300)
    ]
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        built_index = build_index(documents(spark, docs), shard_bytes=8_000)
    built_index.lists.write.parquet(f"{tmp_path}/index")
    index = open_index(spark.read.parquet(f"{tmp_path}/index"))
    num_shards, max_list_length = index.lists.agg(
        count_distinct("shard"), F.max(size("counts"))
    ).first()
    assert num_shards > 6 and max_list_length <= 40

    query_rows = [(1, generate_text(0, 40)), (2, generate_text(1000, 12))]
    result_df = search_index(index, items(spark, query_rows), k, Bm25(k1, b))
    assert rows(result_df) == brute_force_bm25(docs, query_rows, k, k1, b)
