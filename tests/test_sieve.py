"""Tests that filtering by key is exact and the Bloom filter prunes most non-matching rows."""

import pytest

from cartcast.operators import sieve
from cartcast.operators.relational import LINE_KEY
from tests.compare import assert_same_table


@pytest.mark.parametrize(("words", "most_suspects"), [(1, 4_000), (1 << 19, 300)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most_suspects
):
    monkeypatch.setattr(sieve, "reads_large_files", lambda df: True)
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    ids = spark.range(-2_000, 2_000, numPartitions=2)
    lines = ids.selectExpr("nullif(id DIV 4, 1) AS order_id", "id % 2 AS product_id")
    keys_df = lines.filter("(order_id % 20 = 0 OR order_id IS NULL) AND product_id = 0")
    candidate_df, unmatched_df = sieve.split_by_bloom_filter(lines, keys_df, "order_id")
    assert (
        candidate_df.count() <= most_suspects
        and unmatched_df.join(keys_df, "order_id").isEmpty()
    )
    assert_same_table(candidate_df.union(unmatched_df), lines)
    expected = lines.join(keys_df, LINE_KEY, "left_semi")
    assert_same_table(sieve.filter_by_keys(lines, keys_df, LINE_KEY), expected)
