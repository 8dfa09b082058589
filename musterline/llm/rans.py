"""A static range asymmetric numeral system (rANS) codec for token ids, with interleaved states.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014). Ids
are assigned round-robin to lanes, which each have a 64-bit state and share one stream of 32-bit
words. Each step encodes one id per lane in a single vectorized operation.
"""

from __future__ import annotations

import functools
import zlib
from typing import NamedTuple

import numpy as np

from musterline.llm.arrays import lengths_to_offsets
from musterline.llm.tokens import TOKEN_ID_DTYPE

SCALE_BITS = 20
STATE_LOWER_BOUND = 1 << 31
MAX_LANES = 512
STEPS_PER_CHECKPOINT = 512


class TokenChecksumError(ValueError):
    """Stored token ids do not match their checksum."""


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to 2 ** SCALE_BITS, giving each observed id a frequency of at least 1."""
    counts = counts if counts.any() else np.ones_like(counts)
    is_present = counts > 0
    free_slots = (1 << SCALE_BITS) - int(is_present.sum())
    if free_slots < 0:
        raise ValueError(f"more than {1 << SCALE_BITS} different ids")
    cumulative = np.cumsum(counts)
    return is_present + np.diff(
        np.rint(cumulative / cumulative[-1] * free_slots).astype(np.int64), prepend=0
    )


class EncodedTokens(NamedTuple):
    """Encoded token ids. Decoding can start at any checkpoint without reading earlier data."""

    size: int
    states: np.ndarray
    positions: np.ndarray
    checksums: np.ndarray
    words: np.ndarray

    @property
    def segment_size(self) -> int:
        """The number of ids between two checkpoints."""
        return self.states.shape[1] * STEPS_PER_CHECKPOINT


class RansCodec:
    """Encodes and decodes token ids using a fixed table from ``scaled_frequencies``."""

    def __init__(self, frequencies: np.ndarray):
        self._frequency = np.asarray(frequencies, np.uint64)
        self._first_slot = lengths_to_offsets(frequencies).astype(np.uint64)
        self.checksum = zlib.crc32(self._frequency.astype("<u4"))

    @functools.cached_property
    def _id_of_slot(self) -> np.ndarray:
        return np.arange(len(self._frequency), dtype=TOKEN_ID_DTYPE).repeat(
            self._frequency.astype(np.int64)
        )

    def encode(self, ids: np.ndarray) -> EncodedTokens:
        """Encode a non-empty array of ids, each of which must have a nonzero frequency."""
        num_lanes = min(-(-len(ids) // STEPS_PER_CHECKPOINT), MAX_LANES)
        grid = np.pad(ids, (0, -len(ids) % num_lanes), mode="edge").reshape(
            -1, num_lanes
        )
        frequency = self._frequency[grid]
        first_slot = self._first_slot[grid]
        if not frequency.all():
            raise ValueError("an id is missing from the frequency table")
        words = np.empty(grid.shape, "<u4")
        emitted = np.empty(grid.shape, bool)
        state = np.full(num_lanes, STATE_LOWER_BOUND, np.uint64)
        states = []
        # rANS is last-in, first-out, so encode in reverse to decode in the original order.
        for step in reversed(range(len(grid))):
            emitted[step] = needs_renorm = state >> (63 - SCALE_BITS) >= frequency[step]
            words[step] = state
            quotient, remainder = np.divmod(
                np.where(needs_renorm, state >> 32, state), frequency[step]
            )
            state = (quotient << SCALE_BITS) + remainder + first_slot[step]
            if step % STEPS_PER_CHECKPOINT == 0:
                states.append(state)
        segment_size = num_lanes * STEPS_PER_CHECKPOINT
        checksums = [
            zlib.crc32(ids[i : i + segment_size].astype(TOKEN_ID_DTYPE))
            for i in range(0, len(ids), segment_size)
        ]
        return EncodedTokens(
            len(ids),
            np.array(states[::-1], "<u8"),
            lengths_to_offsets(emitted.sum(axis=1))[:-1:STEPS_PER_CHECKPOINT].astype(
                "<u8"
            ),
            np.array(checksums, "<u4"),
            words[emitted],
        )

    def decode(self, encoded: EncodedTokens, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, decoding only the segments needed."""
        segment_size = encoded.segment_size
        segments = [
            self._segment(encoded, i)
            for i in range(start // segment_size, -(-stop // segment_size))
        ]
        return np.concatenate(segments)[start % segment_size :][: stop - start]

    def _segment(self, encoded: EncodedTokens, index: int) -> np.ndarray:
        size = min(encoded.segment_size, encoded.size - index * encoded.segment_size)
        state = encoded.states[index]
        position = int(encoded.positions[index])
        grid = np.empty((-(-size // len(state)), len(state)), TOKEN_ID_DTYPE)
        for step in range(len(grid)):
            slot = state & ((1 << SCALE_BITS) - 1)
            grid[step] = ids = self._id_of_slot.take(slot.view(np.int64)).astype(
                np.intp
            )
            state = (
                self._frequency[ids] * (state >> SCALE_BITS)
                + slot
                - self._first_slot[ids]
            )
            renorm_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | encoded.words[position : position + len(renorm_lanes)]
            )
            position += len(renorm_lanes)
        decoded = grid.reshape(-1)[:size]
        if zlib.crc32(decoded) != encoded.checksums[index]:
            raise TokenChecksumError(f"segment {index} does not match its checksum")
        return decoded
