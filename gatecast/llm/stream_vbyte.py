"""Byte-aligned variable-length integer encoding, with lengths stored in separate control bytes.

Implements Stream VByte (Lemire, Kurz and Rupp, 2018). Each value takes one to four little-endian
data bytes. A control byte stores ``length - 1`` for four values, starting from its lowest two bits.
Since lengths are not parsed from the data, decoding is one table lookup and one scatter.

Each list is zero-padded to a multiple of four values, so lists can be sliced from a stream,
reordered and concatenated without decoding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gatecast.llm.arrays import lengths_to_offsets, pack, concat_ranges

# For each control byte: the lengths of its four values, and which of their 16 bytes are stored.
_BYTE_LENGTHS = 1 + ((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3)
_BYTE_MASKS = (np.arange(4) < _BYTE_LENGTHS[:, :, None]).reshape(256, 16)


def control_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the number of control bytes needed for each list length."""
    return (lengths + 3) // 4


def encode(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[pa.BinaryArray, pa.BinaryArray]:
    """Encode concatenated integer lists, returning each list's control bytes and data bytes."""
    value_mask = _non_padding_mask(lengths)
    padded = np.zeros(len(value_mask), "<u4")
    padded[value_mask] = values
    size_codes = sum((padded >= 256**size).view(np.uint8) for size in (1, 2, 3))
    control = (
        size_codes[0::4]
        | size_codes[1::4] << 2
        | size_codes[2::4] << 4
        | size_codes[3::4] << 6
    )
    data = np.compress(_BYTE_MASKS.take(control, axis=0).ravel(), padded.view(np.uint8))

    control_offsets = lengths_to_offsets(control_lengths(lengths))
    data_offsets = lengths_to_offsets(_BYTE_LENGTHS.sum(axis=1)[control])[
        control_offsets
    ]
    return pack(control, control_offsets), pack(data, data_offsets)


def decode(control: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Decode the concatenated control and data bytes of several lists into a flat integer array."""
    padded = np.zeros(16 * len(control), np.uint8)
    padded[np.flatnonzero(_BYTE_MASKS.take(control, axis=0))] = data
    return padded.view("<u4")[_non_padding_mask(lengths)]


def _non_padding_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask over the padded lists that is true for values and false for padding."""
    offsets = 4 * lengths_to_offsets(control_lengths(lengths))
    value_mask = np.ones(offsets[-1], bool)
    value_mask[concat_ranges(offsets[:-1] + lengths, -lengths % 4)] = False
    return value_mask
