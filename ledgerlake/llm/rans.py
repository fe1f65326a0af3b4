"""Static range asymmetric numeral coding of token ids with numpy.

A block's ids are dealt over ``LANES`` interleaved lanes that share one stream of
32-bit words, so each numpy step codes one id per lane.  Every ``SECTION_STEPS``
steps the lanes' states and the place in the stream are kept as a checkpoint;
the sections between them decode side by side.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SCALE_BITS = 20
LANES = 256
SECTION_STEPS = 256
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)
SCALE = np.uint64(SCALE_BITS)


class Table(NamedTuple):
    """Scaled frequency of each id, the sum of those before it, and the id of
    each of the 2^SCALE_BITS slots."""

    frequency: np.ndarray
    before: np.ndarray
    slots: np.ndarray


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to the sum 2^SCALE_BITS; ids that occur keep at least 1."""
    seen = counts > 0
    if not seen.any():
        return np.zeros(len(counts), np.int64)
    room = (1 << SCALE_BITS) - int(seen.sum())
    share = counts * (room / counts.sum())
    scaled = np.where(seen, 1 + np.floor(share).astype(np.int64), 0)
    scaled[np.argmax(counts)] += (1 << SCALE_BITS) - scaled.sum()
    return scaled


def coding_table(frequencies: np.ndarray) -> Table:
    before = np.cumsum(frequencies) - frequencies
    slots = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)
    return Table(frequencies.astype(np.uint64), before.astype(np.uint64), slots)


def encode(ids: np.ndarray, table: Table) -> tuple[bytes, bytes]:
    """Word stream and checkpoints of one block of ids."""
    steps = -(-len(ids) // LANES)
    padded = np.full(steps * LANES, np.argmax(table.frequency), np.int64)
    padded[: len(ids)] = ids
    frequency = table.frequency[padded].reshape(steps, LANES)
    before = table.before[padded].reshape(steps, LANES)
    highest = frequency << np.uint64(63 - SCALE_BITS)
    state = np.full(LANES, LOWEST)
    words, sizes, checkpoints = [], np.zeros(steps, np.int64), []
    # The last id is coded first, so that decoding runs forwards.
    for step in range(steps - 1, -1, -1):
        full = state >= highest[step]
        out = state[full]
        words.append(out.astype(np.uint32))
        sizes[step] = len(out)
        state[full] = out >> WORD
        quotient = state // frequency[step]
        state = (quotient << SCALE) + (state - quotient * frequency[step]) + before[step]
        if step % SECTION_STEPS == 0:
            checkpoints.append(state.copy())
    places = (np.cumsum(sizes) - sizes)[::SECTION_STEPS].astype("<u8")
    states = np.array(checkpoints[::-1], "<u8").reshape(-1, LANES)
    stream = np.concatenate(words[::-1] or [np.empty(0, np.uint32)]).astype("<u4")
    return stream.tobytes(), np.column_stack([places, states]).tobytes()


def decode(stream: bytes, checkpoints: bytes, count: int, table: Table) -> np.ndarray:
    """The ids of one block, all sections side by side."""
    words = np.concatenate([np.frombuffer(stream, "<u4"), np.zeros(1, np.uint32)]).astype(np.uint64)
    marks = np.frombuffer(checkpoints, "<u8").reshape(-1, LANES + 1)
    place, state = marks[:, 0].astype(np.int64), marks[:, 1:].copy()
    steps = -(-count // LANES)
    ids = np.empty((len(marks), SECTION_STEPS, LANES), np.uint32)
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for step in range(min(steps, SECTION_STEPS)):
        # The last section may be shorter than the others.
        live = len(marks) - (step >= steps - (len(marks) - 1) * SECTION_STEPS)
        now = state[:live]
        slot = now & mask
        found = table.slots[slot]
        ids[:live, step] = found
        now = table.frequency[found] * (now >> SCALE) + slot - table.before[found]
        low = now < LOWEST
        taken = np.cumsum(low, axis=1)
        read = (place[:live, None] + taken - 1)[low]
        now[low] = (now[low] << WORD) | words[read]
        place[:live] += taken[:, -1]
        state[:live] = now
    return ids.reshape(-1)[:count]
