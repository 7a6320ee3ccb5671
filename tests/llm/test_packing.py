"""Tests for sequence packing against the tokenizer library and sequential best-fit packing."""

import zlib
from bisect import bisect_left, insort
from collections import Counter
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartcast.llm import packing, queries
from cartcast.session import sql_settings
from cartcast.sources.tables import create_local_df
from tests.compare import rows
from tests.llm.corpus import (
    WORD_TOKENIZER,
    documents,
    sort_rows,
    generate_text,
    read_rows,
)

LENGTHS = {
    "mixed": [min(int(Random(n).lognormvariate(3, 1)) + 1, 100) for n in range(1500)],
    "tiny": [1] * 2000,
    "wide gaps": [51] * 10 + [2] * 600,
}


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(placements, capacity):
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert (
        len(sequence_lengths)
        <= 1.01 * sequential_best_fit([row[2] for row in placements], capacity) + 1
    )


def test_query_packs_each_piece_exactly_once(spark, corpus):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    expected = []
    for doc_id, text in read_rows(corpus):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            expected.append((doc_id, piece_index, start, len(piece), zlib.crc32(piece)))
    actual = rows(queries.packed_pieces(spark, corpus))
    assert [row[:5] for row in actual] == sort_rows(expected)
    assert_well_packed([(row[5], row[6], row[3]) for row in actual], 4096)


@pytest.mark.parametrize("name", LENGTHS)
def test_range_partitioned_packing_is_as_efficient_as_sequential_best_fit(spark, name):
    pieces_df = create_local_df(
        spark, [(n, "x") for n in LENGTHS[name]], "length long, key string"
    )
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        placements = rows(
            packing.best_fit(pieces_df, 100), "sequence_id", "offset", "length"
        )
    assert sorted(row[2] for row in placements) == sorted(LENGTHS[name])
    assert_well_packed(placements, 100)


@pytest.mark.parametrize("span", [(700, 1_699), (1_000, 2_500)])
def test_packs_pieces_near_one_third_of_capacity_efficiently(spark, span):
    lengths = [(Random(n).randint(*span),) for n in range(20_000)]
    packed_df = packing.best_fit(create_local_df(spark, lengths, "length long"))
    assert_well_packed(rows(packed_df, "sequence_id", "offset", "length"), 4096)


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = create_local_df(
        spark, [(n, 3 + n % 2 * 3) for n in range(40)], "doc_id long, length long"
    )
    assert rows(packing.best_fit(pieces_df, 10)) == rows(
        packing.best_fit(pieces_df.repartition(3), 10)
    )


def test_assigns_piece_to_best_fitting_sequence(spark):
    pieces_df = create_local_df(
        spark, [(n,) for n in (60, 70, 80, 25, 15)], "length long"
    )
    sequence_ids = dict(rows(packing.best_fit(pieces_df, 100), "length", "sequence_id"))
    assert (sequence_ids[25], sequence_ids[15]) == (sequence_ids[70], sequence_ids[80])


def test_rejects_oversized_piece(spark):
    with pytest.raises(Exception, match="1 to 10 tokens"):
        packing.best_fit(create_local_df(spark, [(11,)], "length long"), 10)


def test_sequences_contain_each_piece_at_its_offset(spark):
    docs_df = documents(spark, [(n, generate_text(n, 9 * n)) for n in range(6)])
    packed_df = packing.best_fit(
        packing.split_into_pieces(docs_df, WORD_TOKENIZER, 1, 64), 64
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert piece.offset in sequence.offsets


def test_preserves_extra_columns_of_any_type(spark):
    pieces_df = spark.range(1, 5).selectExpr("id AS length", "map('n', id) AS `a.b`")
    packed_rows = packing.best_fit(pieces_df, 5).collect()
    assert sorted((row.length, row["a.b"]["n"]) for row in packed_rows) == [
        (n, n) for n in range(1, 5)
    ]
