"""Tests for persisting, reloading and appending to a vector index."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from cartcast.llm.vector_search import build_vector_index, search_vectors
from cartcast.llm.vector_store import add_vectors, open_vector_index, write_vector_index
from tests.compare import rows
from tests.llm.test_vector_search import assert_exact, brute_force_knn


@pytest.fixture
def embeddings(spark):
    components = [(F.hash("id", lit(axis)) / 2**31).cast("float") for axis in range(6)]
    vectors_df = spark.range(400, numPartitions=2).select("id", array(*components))
    return vectors_df.toDF("vec_id", "embedding")


def test_reloaded_index_preserves_routing_and_neighbours(spark, embeddings, tmp_path):
    index = build_vector_index(embeddings)
    write_vector_index(index, str(tmp_path))
    reloaded = open_vector_index(spark, str(tmp_path))

    points = np.random.default_rng(0).normal(size=(50, 6))
    assert (reloaded.router.scores(points) == index.router.scores(points)).all()
    query_df = embeddings.filter("vec_id % 20 = 0")
    actual = rows(search_vectors(reloaded, query_df, probes=2))
    assert len(actual) == 200 and actual == rows(
        search_vectors(index, query_df, probes=2)
    )


def test_persisted_empty_index_returns_no_rows(spark, embeddings, tmp_path):
    write_vector_index(build_vector_index(embeddings.limit(0)), str(tmp_path))
    assert search_vectors(open_vector_index(spark, str(tmp_path)), embeddings).isEmpty()


def test_opening_incomplete_index_raises(spark, embeddings, tmp_path):
    embeddings.write.parquet(f"{tmp_path}/rows")
    with pytest.raises(FileNotFoundError, match="no finished vector index"):
        open_vector_index(spark, str(tmp_path))


def test_add_vectors_is_idempotent(spark, embeddings, tmp_path):
    folder = str(tmp_path)
    query_df = embeddings.filter("vec_id % 20 = 0")
    initial_index = build_vector_index(embeddings.filter("vec_id < 250"))
    write_vector_index(initial_index, folder)
    invalid_df = spark.sql(
        "VALUES (900, NULL), (901, array(1F)), (NULL, array_repeat(1F, 6))"
    )
    batch_df = embeddings.filter("vec_id >= 250").union(invalid_df)
    assert [add_vectors(batch_df, folder, "later") for _ in range(2)] == [True, False]
    assert add_vectors(batch_df.limit(0), folder, "nothing")
    with pytest.raises(FileExistsError):
        write_vector_index(initial_index, folder)

    index = open_vector_index(spark, folder)
    pairs = rows(embeddings)
    assert index.sizes.sum() == index.rows.count() == 400
    actual = rows(search_vectors(index, query_df, probes=len(index.sizes)))
    assert_exact(actual, brute_force_knn(pairs, pairs[::20]))


def test_add_vectors_rejects_index_without_partitions(embeddings, tmp_path):
    write_vector_index(build_vector_index(embeddings.limit(0)), str(tmp_path))
    with pytest.raises(ValueError, match="no partitions"):
        add_vectors(embeddings, str(tmp_path), "later")


def test_search_prunes_unprobed_partitions(spark, embeddings, tmp_path):
    index = build_vector_index(embeddings)
    query_df = embeddings.filter("vec_id = 7")
    write_vector_index(index, str(tmp_path))
    probed_dir = f"partition={index.rows.filter('vec_id = 7').first().partition}"
    other_files = [
        file for file in tmp_path.rglob("*.parquet") if file.parent.name != probed_dir
    ]
    for file in other_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_text("unreadable")
    actual = rows(
        search_vectors(open_vector_index(spark, str(tmp_path)), query_df, k=2, probes=1)
    )
    assert (
        other_files
        and len(actual) == 2
        and actual == rows(search_vectors(index, query_df, k=2, probes=1))
    )
