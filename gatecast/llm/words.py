"""Tokenize a batch of texts into lowercase words without creating a Python object per word."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatecast.llm.arrays import lengths_to_offsets, pack, unpack_arrow_array

# Major Unicode categories: letters, combining marks and numbers.
LETTERS = "LM"
LETTERS_AND_DIGITS = "LMN"


@dataclass(frozen=True)
class Words:
    """The word tokens of a batch of texts, in order.

    ``data`` holds the UTF-8 bytes of all texts, each followed by a newline. ``text_starts``,
    ``starts`` and ``ends`` are byte offsets into it. ``letters`` is ``data`` with the separators
    removed, and ``letter_bounds`` holds the word offsets into ``letters``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    letters: np.ndarray
    letter_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, categories: str = LETTERS_AND_DIGITS) -> Words:
        """Tokenize texts into maximal runs of characters in the given Unicode categories."""
        data, text_starts = unpack_arrow_array(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        in_word = _in_categories(data, categories)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            text_starts,
            starts,
            ends,
            data[in_word],
            lengths_to_offsets(ends - starts),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def lowered(self) -> pa.StringArray:
        """All words, lowercased."""
        return pc.utf8_lower(pack(self.letters, self.letter_bounds).view(pa.string()))

    @property
    def vocabulary(self) -> pa.StringArray:
        return self._coded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """Each word's index in ``vocabulary``."""
        return self._coded.indices.to_numpy()

    def joined(self, merge_with_next: np.ndarray) -> Words:
        """Merge each word flagged in ``merge_with_next`` with the following word."""
        is_start = ~np.concatenate([[False], merge_with_next])
        return replace(
            self,
            starts=self.starts[is_start[:-1]],
            ends=self.ends[~merge_with_next],
            letter_bounds=self.letter_bounds[is_start],
        )

    def extent(self, first_word: np.ndarray, last_word: np.ndarray) -> np.ndarray:
        """Return start and exclusive end offsets of word spans, in code points within each text."""
        text_offsets = self.text_starts[
            np.searchsorted(self.bounds, first_word, "right") - 1
        ]
        offsets = np.stack(
            [text_offsets, self.starts[first_word], self.ends[last_word]]
        )
        offsets -= np.searchsorted(np.flatnonzero((self.data & 0xC0) == 0x80), offsets)
        return offsets[1:] - offsets[0]

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        return self.lowered.dictionary_encode()


def to_padded_code_points(vocabulary: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the code points and word offsets."""
    padded = pc.binary_join_element_wise(" ", vocabulary, " ", "")
    code_points = _code_points(unpack_arrow_array(padded)[0]).astype(np.uint64)
    return code_points, lengths_to_offsets(pc.utf8_length(padded).to_numpy())


def _code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def _in_categories(data: np.ndarray, categories: str) -> np.ndarray:
    """Return a mask of the UTF-8 bytes whose character is in one of the Unicode categories."""
    non_ascii = np.flatnonzero(data > 0x7F)
    code_points = _code_points(data[non_ascii])
    counts = np.bincount(code_points, minlength=256)
    lookup = np.zeros(len(counts), bool)
    for code_point in [*range(0x80), *np.flatnonzero(counts).tolist()]:
        lookup[code_point] = unicodedata.category(chr(code_point))[0] in categories

    mask = np.frombuffer(bytearray(data).translate(lookup[:256].tobytes()), bool)
    byte_widths = (
        1 + (code_points > 0x7F) + (code_points > 0x7FF) + (code_points > 0xFFFF)
    )
    mask[non_ascii] = np.repeat(lookup[code_points], byte_widths)
    return mask
