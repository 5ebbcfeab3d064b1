"""Array helpers for tasks that receive Arrow batches of text."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def expand(self, vocab_lists: pa.ListArray) -> pa.ListArray:
        """Given one list per vocabulary entry, concatenate the lists for the words of each text."""
        word_lists = vocab_lists.take(self.codes)
        return list_array(
            np.asarray(word_lists.offsets)[self.offsets], word_lists.values
        )


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and dictionary-encode, so that expensive work runs once per distinct word."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.values.dictionary_encode()
    vocabulary = encoded.dictionary
    codes = np.asarray(encoded.indices)
    offsets = np.asarray(word_lists.offsets, np.int64)
    if (empty_code := vocabulary.index("").as_py()) >= 0:
        empty_idx = np.flatnonzero(codes == empty_code)
        vocabulary = pa.concat_arrays(
            [vocabulary[:empty_code], vocabulary[empty_code + 1 :]]
        )
        codes = np.delete(codes - (codes > empty_code), empty_idx)
        offsets = offsets - np.searchsorted(empty_idx, offsets)
    return Words(vocabulary, codes, offsets)


def balanced_ranges(sizes, limit: int) -> Iterator[tuple[int, int]]:
    """Partition consecutive items into ranges of nearly equal size, each at most ``limit`` plus one item."""
    ends = np.cumsum(np.asarray(sizes, np.int64) + 1)
    if len(ends):
        target_ends = np.linspace(0, ends[-1], -(-ends[-1] // limit) + 1)[1:]
        yield from pairwise(
            [0, *np.unique(np.searchsorted(ends, target_ends) + 1).tolist()]
        )


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column, which determines a task's memory usage."""
    for batch in batches:
        for start, stop in balanced_ranges(pc.binary_length(batch["text"]), limit):
            yield batch.slice(start, stop - start)
    # Python workers are reused across tasks and would otherwise retain peak memory that other stages need.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_indices(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` of all runs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(offsets, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of numbers into a binary value, avoiding per-element serialization in Spark."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def unpack(packed: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array into numbers and run offsets; the inverse of ``pack``."""
    packed = packed.cast(pa.large_binary())
    _, byte_offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, packed.offset + len(packed) + 1
    )[packed.offset :]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def python_strings(strings: pa.Array) -> list[str]:
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN
    values = (values ^ values >> 30) * _MIX_A
    values = (values ^ values >> 27) * _MIX_B
    return values ^ values >> 31


def run_sums(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of hashes modulo 2**64; an empty run sums to 0."""
    return np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])[offsets])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits by summing the hashes of its (position, byte) pairs."""
    data, offsets = unpack(strings)
    return run_sums(
        hash_integers(run_indices(0, np.diff(offsets)) << 8 | data), offsets
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of the ``width`` hashes starting at each position, zero-padding at the end."""
    windows = hashes.copy()
    for step in range(1, width):
        windows *= _GOLDEN
        windows[:-step] += hashes[step:]
    return windows


def hash_spans(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Compute the same hash as ``hash_windows`` for variable-width windows beginning at ``starts``."""
    inverse = np.uint64(pow(int(_GOLDEN), -1, 1 << 64))
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), base)) for base in (_GOLDEN, inverse)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(hashes * inverse_powers)]
    )
    return (prefix_sums[starts + widths] - prefix_sums[starts]) * powers[
        starts + widths - 1
    ]
