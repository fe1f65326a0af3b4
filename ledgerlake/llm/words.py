"""Words and word windows of Arrow text columns, found and hashed with numpy.

A word is a run of bytes other than the six ASCII white-space characters
(``[^\\x20\\x09-\\x0D]+``).  Everything here works on the column's UTF-8 buffer,
so no Python object is made per word.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

# Classes of bytes, as bits: neighbouring bytes belong together if their classes
# share a bit.
SPACE = 128
WHITE_SPACE = [0x20, *range(0x09, 0x0E)]
WORD_CLASSES = np.ones(256, np.uint8)
WORD_CLASSES[WHITE_SPACE] = SPACE

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Masks that keep the first 0 to 8 bytes of a little-endian 64-bit value.
KEEP_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
BYTE_FACTOR = np.uint64(0x9E3779B97F4A7C55)
WINDOW_FACTOR = np.uint64(0xD6E8FEB86659FD95)


class Words(NamedTuple):
    """Words of consecutive rows: byte range, row number and hash of each."""

    first: np.ndarray
    last: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, and the offset at which each row starts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole rows of about ``block_bytes``, so that
    temporary arrays stay small: first row number, bytes, row offsets."""
    data, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def find_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORD_CLASSES) -> Words:
    """Maximal runs of bytes of one row that belong together by their classes."""
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none, none, none, np.empty(0, np.uint64))
    kind = classes[data]
    border = np.empty(len(data) + 1, bool)
    border[0] = border[-1] = True
    np.equal(kind[1:] & kind[:-1], 0, out=border[1:-1])
    border[offsets] = True
    at = np.flatnonzero(border)
    solid = kind[at[:-1]] != SPACE
    first, last = at[:-1][solid], at[1:][solid]
    row = np.searchsorted(offsets, first, side="right") - 1
    if not len(first):
        return Words(first, last, row, np.empty(0, np.uint64))
    return Words(first, last, row, hash_ranges(data, first, last - first))


def hash_ranges(data: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash of each byte range, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    value = length.astype(np.uint64)
    at, left, words = first, length, slice(None)
    while len(at):
        piece = eight[at] & KEEP_BYTES[np.minimum(left, 8)]
        value[words] = mix((value[words] ^ piece) * BYTE_FACTOR)
        more = np.flatnonzero(left > 8)
        words = more if isinstance(words, slice) else words[more]
        at, left = at[more] + 8, left[more] - 8
    return value


def window_hashes(words: Words, size: int, factor: np.uint64 = WINDOW_FACTOR) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` consecutive words of one row, in order, and the
    number of the word at which each window starts."""
    count = len(words.hash) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    value = words.hash[:count].copy()
    for step in range(1, size):
        value *= factor
        value += words.hash[step : step + count]
    start = np.flatnonzero(words.row[:count] == words.row[size - 1 :])
    return mix(value[start]), start
