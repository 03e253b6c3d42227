"""NumPy helpers for reading, tokenising and hashing Arrow string arrays inside Spark tasks.

Variable-length lists use the Arrow layout: one flat array of values, plus ``offsets`` holding the
start index of each list followed by the total length.
"""

from functools import cached_property
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagework.functions.slicing import bounded_slices as bounded_slices

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 mixer in which every output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= _FIRST_MIXER
    values ^= values >> 27
    values *= _SECOND_MIXER
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to 0."""
    totals = np.cumsum(values)
    return np.diff(np.append(totals.dtype.type(0), totals)[offsets])


def list_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each list. Faster than ``list_sums`` for sparse masks."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def as_lists(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), _to_spark_compatible(values)
    )


def as_structs(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        list(map(_to_spark_compatible, fields.values())), list(fields)
    )


def _to_spark_compatible(values) -> pa.Array:
    """Convert to Arrow, viewing NumPy uint64 as int64 because Spark has no unsigned types."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return values if isinstance(values, pa.Array) else pa.array(values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets into ``lists.flatten()``. Null lists are treated as empty."""
    return lengths_to_offsets(np.asarray(lists.value_lengths().fill_null(0)))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their offsets. Null texts are treated as empty."""
    _, offsets, data = (
        binary := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, reading eight bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    offsets = lengths_to_offsets(block_counts := (lengths + 7) >> 3)
    block_indices = concat_ranges(0, block_counts)
    blocks = uint64_windows[np.repeat(starts, block_counts) + 8 * block_indices]
    blocks[offsets[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
    mixed = mix_hash64(blocks + (block_indices + 1).view(np.uint64) * _GOLDEN)
    return mix_hash64(list_sums(mixed, offsets) + lengths.view(np.uint64))


class Words:
    """A batch of texts split into words on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words starting at
    ``offsets[t]``. Null texts have no words.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = get_utf8_buffers(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums and inverse powers for a polynomial rolling hash over the word hashes."""
        count = len(self.hashes)
        powers = np.full(count, _GOLDEN, np.uint64).cumprod()
        inverses = np.full(count + 1, pow(_GOLDEN, -1, 1 << 64), np.uint64).cumprod()
        return np.append(np.uint64(0), (self.hashes * powers).cumsum()), inverses

    def sequence_hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Compute a 64-bit hash of each word sequence, in constant time per sequence."""
        sums, inverses = self._polynomial
        return mix_hash64((sums[starts + lengths] - sums[starts]) * inverses[starts])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each ``width``-word window, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)


class ShingleSets:
    """Each text's distinct ``width``-word shingles, as sorted signed 64-bit hashes.

    ASCII letters are lowercased. A text shorter than ``width`` words produces a single shingle of
    all its words, and a text with no words produces the empty set.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = Words(pc.ascii_lower(texts))
        widths = np.clip(words.counts, 1, width)
        offsets = lengths_to_offsets(counts := words.counts - widths + 1)
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = words.sequence_hashes(starts, np.repeat(widths, counts)).view(np.int64)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        self.values = hashes[is_first]
        self.sizes = counts - list_counts(~is_first, offsets)
        self.offsets = lengths_to_offsets(self.sizes)

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit fingerprint of each set. Equal sets have equal fingerprints."""
        sets = (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )
        return pa.array(
            [blake2b(hashes, digest_size=16).digest() for hashes in sets], pa.binary()
        )

    def to_arrow(self) -> pa.StructArray:
        shingles = as_lists(self.values, self.offsets)
        return as_structs(fingerprint=self.fingerprints(), shingles=shingles)
