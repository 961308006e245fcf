"""Column-wise reading of text batches: words, lines and their hashes as numpy arrays.

Spark hands documents to Python in Arrow batches.  These helpers find word and line bounds for a
whole slice of documents at once instead of looping over documents, and hash each distinct word once.
Offsets are bytes into the slice's shared UTF-8 buffer.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Texts are worked on in slices of about so many bytes; a longer text is a slice of its own.
SLICE_BYTES = 8 << 20
#: ... and hold so many texts at most, so that a text's place in its slice fits 14 bits.
SLICE_ROWS = 1 << 14

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def slices(batches, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each part holds about ``max_bytes`` of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(size, dtype=np.int64) // max_bytes
        cuts = sorted({0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), *range(0, batch.num_rows, SLICE_ROWS), batch.num_rows})
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def runs(lengths: np.ndarray) -> np.ndarray:
    """0..n-1 for each n of ``lengths``, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Texts:
    """The UTF-8 bytes of a slice of texts; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False) -> Texts:
        column = pc.fill_null(column, "")
        if not pa.types.is_string(column.type):
            column = column.cast(pa.string())
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = (np.frombuffer(raw, np.uint8) if raw else np.empty(0, np.uint8))[offsets[0]:offsets[-1]]
        return cls(_LOWER[data] if lower else data, (offsets - offsets[0]).astype(np.int64))

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the stretches where ``inside`` holds; no stretch crosses two texts."""
        n = len(inside)
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        first, last = inside.copy(), inside.copy()
        if n:
            first[1:] &= ~inside[:-1] | edge[1:n]
            last[:-1] &= ~inside[1:] | edge[1:n]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> pa.DictionaryArray:
        """The given stretches, which may not overlap, as codes into their distinct strings."""
        bounds = np.empty(2 * len(starts) + 1, np.int32)
        bounds[0:-1:2], bounds[1::2] = starts, ends
        bounds[-1] = ends[-1] if len(ends) else 0
        both = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(self.data)))
        return both.take(pa.array(np.arange(0, 2 * len(starts), 2))).dictionary_encode()


@dataclass
class Words:
    """The words (runs of anything but ASCII white space) of a slice of texts."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # words bounds[i]..bounds[i + 1] are those of text i
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: Texts) -> Words:
        starts, ends = texts.spans(~SPACES[texts.data])
        coded = texts.strings(starts, ends)
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets), coded.indices.to_numpy(zero_copy_only=False), coded.dictionary)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        return hash_strings(self.vocabulary)[self.codes] if len(self.codes) else np.empty(0, np.uint64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    hashed = xxhash.xxh3_64_intdigest
    return np.fromiter((hashed(s) for s in strings.cast(pa.binary()).to_pylist()), np.uint64, len(strings))


def shingles(word_hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every window of ``size`` words that lies within one text."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    h = word_hashes[:n].copy()
    for k in range(1, size):
        h = h * np.uint64(0x9E3779B97F4A7C15) + word_hashes[k:n + k]
    inside = np.ones(n, bool)
    for k in range(1, size):  # windows that start up to size - 1 words before a text's end reach into the next
        at = bounds[1:] - k
        inside[at[(at >= 0) & (at < n)]] = False
    first = np.flatnonzero(inside)
    return mix(h[first]), first


def hash_runs(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each run of words: a polynomial over their hashes that doesn't depend on where the run stands."""
    powers = [np.full(len(hashes) + 1, base, np.uint64) for base in (_BASE, _INVERSE)]
    for p in powers:
        p[0] = 1
    up, down = (np.cumprod(p, dtype=np.uint64) for p in powers)
    total = np.concatenate([[np.uint64(0)], np.cumsum(hashes * up[:-1], dtype=np.uint64)])
    return mix((total[end] - total[start]) * down[start])


def whole_groups(batches, key: str) -> Iterator[pa.RecordBatch]:
    """Regroup batches whose rows are sorted by ``key`` so that no key is split between two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or keys[0] != held[-1].column(key)[0].as_py()):
            yield pa.concat_batches([*held, batch.slice(0, cut)]) if cut else pa.concat_batches(held)
            held = []
        elif cut:
            yield batch.slice(0, cut)
        held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)
