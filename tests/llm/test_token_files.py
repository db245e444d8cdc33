import shutil
from collections import Counter
from itertools import accumulate, chain
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gatecast.llm import stream_vbyte
from gatecast.llm.arrays import to_list_array, unpack_arrow_array
from gatecast.llm.text_encoder import TextEncoder
from gatecast.llm.token_files import decode_file, read_token_files, write_token_files
from tests.builders import to_sorted_tuples
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
END = 2
FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0.,'~1sSaAéÉßΣİ́世",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "ll",
]


@pytest.fixture(scope="module")
def encoders():
    paths = {name: plain.get_tokenizer_path(name) for name in (WORDS, BYTES)}
    return {
        name: TextEncoder(Tokenizer.from_file(path)) for name, path in paths.items()
    }


def test_stream_vbyte_stores_lengths_in_control_bytes_and_values_in_data_bytes():
    control, data = stream_vbyte.encode(
        np.array([1, 256, 2**16, 2**32 - 1, 255]), np.array([5])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [
        bytes([1, 0, 1, 0, 0, 1, 255, 255, 255, 255, 255, 0, 0, 0])
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=9), max_size=5))
def test_encoded_sequences_can_be_reordered_and_batch_decoded(sequences):
    lengths = np.array([len(sequence) for sequence in sequences], np.int64)
    encoded = stream_vbyte.encode(np.array([*chain(*sequences)], np.uint32), lengths)
    decoded = stream_vbyte.decode(
        *(unpack_arrow_array(stream[::-1])[0] for stream in encoded), lengths[::-1]
    )
    assert decoded.tolist() == [*chain(*sequences[::-1])]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
)
@example(["a", ".", "", ",A", "a..,b"])
def test_per_word_encoding_matches_reference_token_ids(encoders, texts):
    assert encoders[WORDS].goes_by_word and not encoders[BYTES].goes_by_word
    for name, encoder in encoders.items():
        actual = to_list_array(*encoder.encode(pa.array(texts, pa.string())))
        assert actual.to_pylist() == plain.encode_texts(texts, name)


def test_token_files_store_frequency_ranks_in_document_order(spark, tmp_path):
    texts = [generate_text(Random(i), i % 90) for i in range(300)]
    shuffled_df = documents(spark, texts).repartition(3)
    write_token_files(
        shuffled_df,
        str(tmp_path),
        plain.get_tokenizer_path(WORDS),
        END,
        file_bytes=4000,
    )

    files = sorted(tmp_path.glob("tokens-*.bin"))
    doc_ids, _, ranks = zip(
        *(block for file in files for block in decode_file(file.read_bytes()))
    )
    rank_to_token_id = np.fromfile(tmp_path / "ranks.bin", "<u4")
    expected = [token for ids in plain.encode_texts(texts) for token in [*ids, END]]
    assert np.concatenate(doc_ids).tolist() == list(range(300))
    assert rank_to_token_id[np.concatenate(ranks)].tolist() == expected

    counts = Counter(expected)
    file_sizes = [file.stat().st_size for file in files]
    assert [counts[token] for token in rank_to_token_id[: len(counts)]] == sorted(
        counts.values(), reverse=True
    )
    assert (
        len(files) > 5
        and max(file_sizes) < 4500
        and sum(file_sizes) < 1.8 * len(expected)
    )

    # Simulate an orphan file left by a failed task attempt.
    shutil.copy(files[0], tmp_path / "tokens-000000-0000-abandoned.bin")
    assert read_token_files(spark, str(tmp_path)).count() == 300
    with pytest.raises(ValueError, match="not as long"):
        list(decode_file(files[0].read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(
            shuffled_df, str(tmp_path), plain.get_tokenizer_path(WORDS), END
        )


def test_edge_case_rows_round_trip_exactly(spark, odd, tmp_path):
    output_dir = str(tmp_path / "with space")
    write_token_files(odd, output_dir, plain.get_tokenizer_path(WORDS), END)

    rows = sorted(EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0]))
    token_ids = [[*ids, END] for ids in plain.encode_texts([row[1] for row in rows])]
    offsets = accumulate(map(len, token_ids), initial=0)
    actual = to_sorted_tuples(
        read_token_files(spark, output_dir), "start", "doc_id", "ids"
    )
    assert actual == list(zip(offsets, (row[0] for row in rows), token_ids))
