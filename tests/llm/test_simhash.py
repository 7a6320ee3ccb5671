"""Tests for SimHash fingerprints, the byte index and connected components against brute force."""

from itertools import combinations
from random import Random

import pytest
import xxhash

from cartcast.llm import queries
from cartcast.llm.components import find_connected_components
from cartcast.llm.simhash import (
    drop_near_duplicates,
    build_index_shards,
    link_fingerprints,
)
from cartcast.session import sql_settings
from cartcast.sources.tables import create_local_df
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    read_rows,
    split_words,
)


def reference_simhash(text):
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def near_duplicate_groups(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def test_query_matches_brute_force(spark, corpus):
    doc_hashes = [
        (doc_id, reference_simhash(text)) for doc_id, text in read_rows(corpus)
    ]
    groups = near_duplicate_groups([doc_hash for _, doc_hash in doc_hashes], 3)
    expected = []
    for doc_id, doc_hash in doc_hashes:
        ids = [
            other_id
            for other_id, other_hash in doc_hashes
            if other_hash in groups[doc_hash] and other_id is not None
        ]
        expected.append((doc_id, f"{doc_hash:016x}", min(ids, default=None)))
    assert rows(queries.near_duplicates(spark, corpus)) == sort_rows(expected)


@pytest.mark.parametrize(("distance", "tile_rows"), [(3, 512), (3, 5), (1, 5), (6, 40)])
def test_sharding_and_tiling_preserve_connected_components(spark, distance, tile_rows):
    rng = Random(distance)
    fingerprints = set()
    for cluster_size in [150, *[3] * 150]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randint(0, distance + 1))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "print long"
    )
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        edges = rows(link_fingerprints(fingerprints_df, distance, tile_rows))
    assert connected_components(fingerprints, edges) == near_duplicate_groups(
        fingerprints, distance
    )


def test_splits_skewed_bucket_into_small_shards_without_losing_near_duplicate_pairs(
    spark,
):
    rng = Random(2)
    varying_bits = [*range(0, 63, 3), 63]
    fingerprints = {
        sum(1 << bit for bit in rng.sample(varying_bits, n % 5)) - 2**63
        for n in range(1500)
    }
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "print long"
    )
    shards = (
        build_index_shards(fingerprints_df, 3, max_rows=30)
        .toPandas()
        .groupby(["key_bytes", "shard"])
    )
    assert shards.size().between(2, 30).all()
    candidate_pairs = {
        pair
        for _, members in shards["print"]
        for pair in combinations(sorted(members), 2)
    }
    all_pairs = list(combinations(sorted(fingerprints), 2))
    assert candidate_pairs >= {
        (a, b) for a, b in all_pairs if ((a ^ b) % 2**64).bit_count() <= 3
    }
    assert len(candidate_pairs) < len(all_pairs) / 2


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(200, 400)),
        (7, 7),
        (500, 500),
    ]
    roots = rows(
        find_connected_components(create_local_df(spark, edges, "a long, b long"))
    )
    assert roots == [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in [*range(201, 400), 999]
    ]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [-5, 1, 4, 5, 6, 6, 11, 12, 13, 14, 15, 2**62, None]
    assert rows(deduplicated_df, "doc_id") == [(doc_id,) for doc_id in expected]
