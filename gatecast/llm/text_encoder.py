"""Encode text with the tokenizers library, caching token ids per word to avoid repeated work."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gatecast.llm.arrays import (
    WorkerCache,
    to_list_array,
    expand,
    pack,
    unpack_arrow_array,
)

# Lowercase ASCII and Latin-1 letters, which normalizers usually leave unchanged.
_PLAIN_LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PROBE_TEXT = f"It's  A\ttest, 'S\nOf 12 words. a.b,c ab... I\r\n{_PLAIN_LETTERS}\x0bÉ\x0cThe End. "
_SEPARATOR = "~"
_WORDS_PER_TEXT = 128


class TextEncoder:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that lowercases, drops whitespace and splits letters from punctuation encodes each
    word independently of context, so only distinct words need encoding. This is verified on a
    probe text; if the results differ, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._for_plain_words = Tokenizer.from_str(tokenizer.to_str())
        self._for_plain_words.normalizer = None
        self._known_words = WorkerCache(self._encode_words)

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe_texts = [
            _PROBE_TEXT + " ".join([*added_tokens, *map(str.capitalize, added_tokens)])
        ]
        probe_ids, _ = _encode_by_word(pa.array(probe_texts), self._encode_words)
        self.goes_by_word = np.array_equal(
            probe_ids, _encode_each(tokenizer, probe_texts).values
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, ...]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        if self.goes_by_word:
            return _encode_by_word(texts, self._known_words)
        return unpack_arrow_array(
            _encode_each(self._tokenizer, texts.to_pylist()), np.int32
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        is_plain = np.asarray(pc.equal(pc.utf8_trim(words, _PLAIN_LETTERS), ""))
        other_ids = _encode_concatenated(self._tokenizer, words.filter(~is_plain))
        plain_ids = _encode_concatenated(self._for_plain_words, words.filter(is_plain))
        return pa.concat_arrays([other_ids, plain_ids]).take(
            is_plain.argsort(kind="stable").argsort()
        )


def _encode_by_word(
    texts: pa.StringArray, encode_words: Callable[[pa.Array], pa.Array]
) -> tuple[np.ndarray, ...]:
    """Normalize ``Word``, ``word,`` and ``word.`` to one word, split on whitespace, and encode."""
    data, offsets = unpack_arrow_array(texts)
    prev_bytes = np.roll(data, 1)
    prev_bytes[offsets[offsets < len(data)]] = ord(" ")
    starts_word = (prev_bytes == ord(" ")) | (prev_bytes == ord("\n"))
    is_initial_capital = starts_word & (data >= ord("A")) & (data <= ord("Z"))
    follows_letter = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    punct_indices = np.flatnonzero(
        follows_letter & ((data == ord(".")) | (data == ord(",")))
    )
    spaced = np.insert(
        data | is_initial_capital.view(np.uint8) << 5, punct_indices, ord(" ")
    )
    normalized = pack(spaced, offsets + np.searchsorted(punct_indices, offsets)).view(
        pa.string()
    )
    return expand(pc.ascii_split_whitespace(normalized), encode_words)


def _encode_concatenated(tokenizer: Tokenizer, words: pa.StringArray) -> pa.ListArray:
    """Encode words in separator-delimited batches, at half the cost of encoding them one by one."""
    batch_offsets = np.append(np.arange(0, len(words), _WORDS_PER_TEXT), len(words))
    delimited_words = pc.binary_join_element_wise(words, _SEPARATOR, "", " ")
    texts = pc.binary_join(
        to_list_array(delimited_words, batch_offsets), ""
    ).to_pylist()
    separator_ids, *encoded_batches = (
        ids.values.to_numpy() for ids in _encode_each(tokenizer, [_SEPARATOR, *texts])
    )

    id_chunks, lengths = [separator_ids[:0]], [[0]]
    for ids, (start, end) in zip(encoded_batches, pairwise(batch_offsets)):
        is_separator = ids == (separator_ids[0] if len(separator_ids) == 1 else -1)
        separator_indices = np.flatnonzero(is_separator)
        if len(separator_indices) == end - start:
            ids, token_counts = (
                ids[~is_separator],
                np.diff(separator_indices, prepend=-1) - 1,
            )
        else:
            ids, offsets = unpack_arrow_array(
                _encode_each(tokenizer, words[start:end].to_pylist()), np.int32
            )
            token_counts = np.diff(offsets)
        id_chunks.append(ids)
        lengths.append(token_counts)
    return to_list_array(np.concatenate(id_chunks), np.cumsum(np.concatenate(lengths)))


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    # Disable tokenizer parallelism by default, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return pa.array(ids, pa.list_(pa.int32()))
