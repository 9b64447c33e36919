"""Flat NumPy representations of text batches and their words, for vectorized processing inside tasks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes, negated: bool = False) -> bytes:
    """Build a lookup table for :meth:`TextBuffer.where` matching the given bytes, or all others if ``negated``."""
    return bytes((byte in members) != negated for byte in range(256))


NON_WHITESPACE = byte_class(b" \t\n\v\f\r", negated=True)
UTF8_CONTINUATION = byte_class(bytes(range(0x80, 0xC0)))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of consecutive runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting the values at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_span_list_array(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array of structs with ``start`` and ``end`` fields. See :func:`to_list_array`."""
    return to_list_array(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class TextBuffer:
    """A batch of texts in a contiguous UTF-8 buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> TextBuffer:
        """Create a view of an Arrow array, which must not contain nulls."""
        binary = strings.cast(pa.large_binary())
        offsets = np.frombuffer(
            binary.buffers()[1], np.int64, len(binary) + 1, 8 * binary.offset
        )
        return cls(
            np.frombuffer(binary.buffers()[2] or b"", np.uint8)[
                offsets[0] : offsets[-1]
            ],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return a zero-copy Arrow binary array backed by this buffer."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased."""
        return TextBuffer(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def where(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a :func:`byte_class`."""
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def count(self, lookup_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a :func:`byte_class`."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.where(lookup_table)), self.offsets)
        )

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets."""
        return byte_offsets - np.searchsorted(self._continuations, byte_offsets)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte span, reading 8-byte blocks. Spans must be non-empty."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = ends - starts
        head = blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(head + lengths.view(np.uint64) * HASH_MULTIPLIER)
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_idx] - 1) // 8
        span_idx = np.repeat(long_idx, n_tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_idx), n_tail_blocks)
        tail = (
            blocks[starts[span_idx] + offsets]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(tail - offsets.view(np.uint64) * HASH_MULTIPLIER),
            lengths_to_offsets(n_tail_blocks)[:-1],
        )
        hashes[long_idx] = mix64(hashes[long_idx])
        return hashes

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.where(UTF8_CONTINUATION))


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts: text ``i`` has the word indices ``offsets[i]:offsets[i + 1]``."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, word_bytes: bytes = NON_WHITESPACE) -> WordSpans:
        """Tokenize texts into words, defined as maximal runs of bytes that match a :func:`byte_class`."""
        in_word = texts.where(word_bytes)
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.texts.hash_spans(self.starts, self.ends)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def windows(self, size: int) -> np.ndarray:
        """Return the starting word index of every n-gram of ``size`` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def hash_windows(self, window_starts: np.ndarray, size: int) -> np.ndarray:
        """Compute a 64-bit hash of the n-gram of ``size`` words at each index in ``window_starts``."""
        hashes = self.hashes[window_starts]
        for offset in range(1, size):
            hashes *= HASH_MULTIPLIER
            hashes += self.hashes[offset:][window_starts]
        return mix64(hashes)

    def covered_by(self, window_starts: np.ndarray, size: int) -> np.ndarray:
        """Return a boolean mask of the words covered by any of the given n-gram windows."""
        covered = np.zeros(len(self), bool)
        for offset in range(size):
            covered[offset:][window_starts] = True
        return covered
