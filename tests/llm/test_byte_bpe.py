from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gatecast.llm.byte_bpe import ByteBpe, decode_ids, encode_documents
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(plain.ranks())


def encode(bpe, text):
    pieces = pa.array(bpe.splitter.findall(text), pa.string())
    return bpe.encode_pieces(pieces).flatten().to_pylist()


@settings(deadline=None, database=None)
@given(
    st.text(st.characters(max_codepoint=0x2FF) | st.sampled_from("   ''\n\nsaa世界😀 "))
)
def test_token_ids_match_tiktoken(bpe, text):
    assert encode(bpe, text) == plain.byte_encoding().encode_ordinary(text)


@pytest.mark.parametrize("length", [3, 4, 5, 63, 512, 513, 20_001])
def test_long_pieces_and_tied_merges_match_tiktoken(bpe, length):
    texts = [
        "a" * length,
        " " * length,
        "".join(Random(length).choices("etaoin", k=length)),
    ]
    for text in texts:
        assert encode(bpe, text) == plain.byte_encoding().encode_ordinary(text)


def test_multilingual_vocabulary_matches_tiktoken():
    name = "byte_bpe_multi_50k.tiktoken"
    text = "Größenwahn, здравствуйте 你好世界 مرحبا"
    assert encode(ByteBpe(plain.ranks(name)), text) == plain.byte_encoding(name).encode(
        text
    )


def test_token_unreachable_by_merges_only_matches_whole_piece():
    ranks = {bytes([n]): n for n in range(256)} | {b"abc": 256, b"bcd": 257, b"cd": 258}
    reference = tiktoken.Encoding(
        "own",
        pat_str=plain.PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    assert encode(ByteBpe(ranks), "abc,abcd,abce") == reference.encode("abc,abcd,abce")


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        ByteBpe({b"a": 0})


def test_edge_case_rows_round_trip_losslessly(odd, bpe):
    rows = decode_ids(encode_documents(odd, bpe), bpe).collect()

    assert sorted(row.decoded.decode() for row in rows) == sorted(
        row[1] or "" for row in EDGE_CASE_ROWS
    )
    for row in rows:
        assert row.ids == plain.byte_encoding().encode_ordinary(row.decoded.decode())
        assert row["a.b"] == (5 if row.doc_id == 2 else None)
