"""Test the streaming BPE encoder and decoder against the ``tokenizers`` library."""

from hashlib import sha256
from itertools import pairwise
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from cartcast.llm import bpe, bpe_stream, queries
from cartcast.llm.bpe_stream import (
    BpeModel,
    MergeTable,
    StreamDecoder,
    StreamEncoder,
    compute_required_lookahead,
)
from cartcast.llm.tokens import ID_TYPE, TextEncoder, read_tokenizer_json
from cartcast.llm.words import WordCache, byte_alphabet
from cartcast.sources.tables import create_local_df
from tests.compare import rows
from tests.llm.corpus import (
    BYTE_TOKENIZER,
    EDGE_CASE_ROWS,
    WORD_TOKENIZER,
    documents,
    sort_rows,
    read_rows,
)

EDGE_CASE_STRINGS = [
    *"'rvelsS1 \n\x1c\xa0\x85!<|Σİé🙂",
    *map(chr, (0x301, 0x323, 0x338, 0x1100, 0x1161, 0x11A8, 0x212B)),
    *("<|endoftext|>", "<|startof", "text|>", "'re", "thing" * 30, "!'" * 40, " " * 70),
]
texts = st.lists(
    st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4), max_size=25
).map("".join)


@pytest.fixture(
    scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER], ids=["word", "byte"]
)
def definition(request):
    return read_tokenizer_json(request.param)


@pytest.fixture(scope="module")
def model(definition):
    return BpeModel(definition)


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def word_encoder(definition):
    return TextEncoder(definition)


def encode_in_chunks(model, text, chunk_size):
    """Encode text in chunks and return the token IDs and the encoder's peak buffer size."""
    encoder = StreamEncoder(model)
    ids = []
    peak_buffer_size = 0
    for start in range(0, len(text), chunk_size):
        ids += encoder.feed(text[start : start + chunk_size]).tolist()
        peak_buffer_size = max(peak_buffer_size, encoder.held)
    return ids + encoder.feed("", final=True).tolist(), peak_buffer_size


@settings(max_examples=300, deadline=None)
@given(texts, st.sampled_from([1, 2, 7, 100, 10_000]))
def test_encoding_matches_library_for_any_chunk_size(
    model, library, word_encoder, text, chunk_size
):
    expected = library.encode(text, add_special_tokens=False).ids
    assert encode_in_chunks(model, text, chunk_size)[0] == expected
    assert (
        np.frombuffer(word_encoder.encode(text.encode()), ID_TYPE).tolist() == expected
    )


def test_latin_character_classes_match_library(model, library):
    for code_point in [*range(0x300), *range(0x2010, 0x205F)]:
        text = "a{0}b 1{0}!{0} {0}{0}".format(chr(code_point))
        assert encode_in_chunks(model, text, 100)[0] == library.encode(text).ids, hex(
            code_point
        )


@pytest.mark.parametrize(
    "parts", [["a"], ["th", "ing", "er", "é"], [*"!.'-="], [" ", "\n"], ["漢"]]
)
def test_encodes_long_word_in_constant_memory(model, library, parts):
    text = "".join(Random(0).choices(parts, k=20_000)) + "s end"
    ids, peak_buffer_size = encode_in_chunks(model, text, 37)
    assert ids == library.encode(text).ids
    assert peak_buffer_size < model.merges.window + 100


def test_consecutive_combining_marks_are_scanned_once(model, library, monkeypatch):
    text = "a e" + "\u0301\u0323" * 2_000 + "b c"
    regex_spy = Mock(wraps=bpe_stream._COMBINING)
    monkeypatch.setattr(bpe_stream, "_COMBINING", regex_spy)
    assert encode_in_chunks(model, text, 50)[0] == library.encode(text).ids
    assert regex_spy.match.call_count < 2 * len(text)


def test_lookahead_covers_chained_merges():
    letters = "abcdefghij"
    merges = list(pairwise(letters))[::-1]
    tokens = [*byte_alphabet(), *map("".join, merges)]
    table = MergeTable({token: n for n, token in enumerate(tokens)}, merges)
    # The first token depends on the last letter.
    assert [
        tokens[table.finish(word)[0]] for word in (b"abcdefghi", b"abcdefghij")
    ] == ["a", "ab"]
    assert table.lookahead == len(letters)
    for padding in range(20):
        ids = table.finish(b"z" * padding + letters.encode() * 5)
        assert [tokens[n] for n in ids[padding:]] == ["ab", "cd", "ef", "gh", "ij"] * 5


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="after using it"):
        compute_required_lookahead([("ab", "c"), ("a", "b")])


@settings(deadline=None)
@given(st.lists(st.integers(94, 255) | st.integers(0, 51_000)), st.integers(1, 5))
def test_decoding_matches_library_for_arbitrary_ids(model, library, ids, chunk_size):
    decoder = StreamDecoder(model)
    id_array = np.array(ids, np.int32)
    chunks = [
        decoder.feed(id_array[i : i + chunk_size])
        for i in range(0, len(ids), chunk_size)
    ]
    text = "".join(chunks) + decoder.feed(id_array[:0], final=True)
    assert text == library.decode(ids, skip_special_tokens=False)


def test_unsupported_tokenizer_falls_back_to_library():
    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER)
    tokenizer.normalizer = normalizers.NFKD()
    ids = TextEncoder(tokenizer.to_str()).encode("½ café".encode())
    assert np.frombuffer(ids, ID_TYPE).tolist() == tokenizer.encode("½ café").ids
    with pytest.raises(NotImplementedError, match="more than NFC"):
        BpeModel(tokenizer.to_str())


def test_word_cache_size_is_bounded():
    cache = WordCache(str.upper, capacity=8)
    words = [*(f"w{n}" for n in range(50)), "long" * 20]
    assert [cache[word] for word in words] == [word.upper() for word in words]
    assert len(cache) <= 8 and "w0" in cache and words[-1] not in cache


def test_round_trip_query_matches_library(spark, corpus):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    expected = []
    for doc_id, text in read_rows(corpus):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(s.encode()).hexdigest() for s in hash_inputs))
        )
    assert rows(queries.bpe_round_trip(spark, corpus)) == sort_rows(expected)


def test_lossless_tokenizer_round_trips_documents(spark):
    encoded = bpe.encode_documents(documents(spark, EDGE_CASE_ROWS), BYTE_TOKENIZER)
    invalid_ids = create_local_df(
        spark, [(50, None), (51, [None, 64, -1])], encoded.schema
    )
    decoded = bpe.decode_documents(encoded.unionByName(invalid_ids), BYTE_TOKENIZER)
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS] + [
        (50, ""),
        (51, "a"),
    ]
    assert rows(decoded) == sort_rows(expected)
