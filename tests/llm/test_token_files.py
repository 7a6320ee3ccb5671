"""Tests for bit packing, the token file format and the corpus round trip."""

import io
import zlib

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from cartcast.llm import queries, token_files
from cartcast.llm.packed_ids import (
    PackedReader,
    PackedWriter,
    bits_needed,
    pack_bits,
    unpack_bits,
)
from cartcast.session import sql_settings
from tests.compare import rows
from tests.llm.corpus import (
    WORD_TOKENIZER,
    documents,
    sort_rows,
    generate_text,
    read_rows,
)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_little_endian_and_round_trips(bits):
    for count in (0, 1, 7, 8, 29):
        ids = np.random.default_rng(count).integers(
            1 << bits, size=count, dtype=np.uint32
        )
        packed_int = sum(
            int(value) << bits * position for position, value in enumerate(ids)
        )
        packed = pack_bits(ids, bits)
        assert packed == packed_int.to_bytes(-(-count * bits // 8), "little")
        assert unpack_bits(packed, bits, count).tolist() == ids.tolist()


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert [bits_needed(n) for n in (0, 1, 2, 31_999, 65_535, 65_536)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


def test_random_access_reads_only_required_blocks():
    ids = np.arange(100, dtype="<u4")
    sink = io.BytesIO()
    writer = PackedWriter(sink, bits=7, block_ids=10)
    for doc_id, token_ids in zip([5, None, -1], np.split(ids, [33, 33])):
        writer.add(doc_id, token_ids.tobytes())
    writer.finish()
    # Deliberately corrupt the first block.
    reader = PackedReader(io.BytesIO(b"\xff" + sink.getvalue()[1:]))
    assert reader.ids(19, 61).tolist() == list(range(19, 61))
    actual = [(*reader.document(n)[:2], reader.document(n)[2].tolist()) for n in (2, 1)]
    assert actual == [(-1, 33, list(range(33, 100))), (None, 33, [])]
    with pytest.raises(ValueError, match="damaged"):
        reader.document(0)
    with pytest.raises(ValueError, match="Not a complete file"):
        PackedReader(io.BytesIO(sink.getvalue()[:-1]))


def test_round_trip_query_matches_tokenizer_in_doc_id_order(spark, corpus):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    expected = []
    for doc_id, text in read_rows(corpus):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, len(ids), zlib.crc32(ids)))
    actual = rows(queries.token_file_round_trip(spark, corpus))
    assert sort_rows((doc_id, *rest) for doc_id, _, *rest in actual) == sort_rows(
        expected
    )
    assert [row[1] for row in actual] == np.cumsum([0, *(row[2] for row in actual)])[
        :-1
    ].tolist()


def test_multiple_files_form_one_stream_and_orphan_files_are_ignored(spark, tmp_path):
    records = [(n * 7 % 40, generate_text(n, 20)) for n in range(40)]
    docs_df = documents(spark, records)
    folder = tmp_path / "token files"
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        token_files.write_token_files(
            docs_df, str(folder), WORD_TOKENIZER, 70_000, file_ids=150
        )
    (folder / "tokens-000000-0000-lost.bin").write_bytes(b"left by a failed attempt")

    encode = Tokenizer.from_file(WORD_TOKENIZER).encode
    expected = [n for _, text in sorted(records) for n in [*encode(text).ids, 70_000]]
    actual = rows(token_files.read_token_files(spark, str(folder)), "start", "ids")
    assert np.frombuffer(b"".join(ids for _, ids in actual), "<u4").tolist() == expected

    files = token_files.read_manifest(spark, str(folder)).collect()
    assert len(files) > 8
    with token_files.open_token_file(str(folder), files[5].file) as reader:
        assert reader.bits == 17
        assert reader.ids(3, 9).tolist() == expected[files[5].start :][3:9]
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_files(docs_df, str(folder), WORD_TOKENIZER, 2)


def test_duplicate_doc_ids_are_ordered_by_text_hash(spark, tmp_path):
    records = [(1, generate_text(n, 5)) for n in range(8)]
    by_hash = sorted(
        records, key=lambda row: xxh64_intdigest(row[1].encode(), 42) ^ 1 << 63
    )
    encode = Tokenizer.from_file(WORD_TOKENIZER).encode
    expected = [
        np.array([*encode(text).ids, 2], "<u4").tobytes() for _, text in by_hash
    ]
    for name, docs in {"forwards": records, "backwards": records[::-1]}.items():
        folder = f"{tmp_path}/{name}"
        token_files.write_token_files(documents(spark, docs), folder, WORD_TOKENIZER, 2)
        actual = rows(token_files.read_token_files(spark, folder), "start", "ids")
        assert [ids for _, ids in actual] == expected
