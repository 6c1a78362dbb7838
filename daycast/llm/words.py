"""Vectorised word splitting and hashing over Arrow string columns.

Inside a task, a slice of texts is one run of UTF-8 bytes.  Words, their hashes
and the hashes of every run of k words come from a handful of numpy passes over
those bytes, with no Python loop per word.  Hashes are polynomials modulo 2**64,
so any span's hash is a difference of two running sums; two different spans share
a hash with a chance near 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds a task's memory whatever the batch holds.
SLICE_BYTES = 1 << 16

_WHITE = [0x20, *range(0x09, 0x0E)]
#: Words are runs of anything but ASCII white space.
NOT_WHITE = bytes(b not in _WHITE for b in range(256))
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = bytes(b >= 0x80 or chr(b).isalnum() for b in range(256))
#: Byte values with A-Z lower-cased.
LOWER = bytes(range(256)).lower()

_BASE = 0x9E3779B97F4A7C17
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for exponents 0 to n at least."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        steps = np.full(size, _BASE, np.uint64)
        back = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverses = np.cumprod(steps), np.cumprod(back)
    return _powers, _inverses


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SpanHashes:
    """Hashes of any span of a sequence of 64-bit values, from one running sum."""

    def __init__(self, values: np.ndarray):
        powers, self._back = _power_tables(len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])


@dataclass
class Words:
    """Words of a slice of texts, in order; text i holds words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def room(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each value's offsets in them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(column) else np.empty(0, np.uint8)
    return data, offsets - offsets[0] if len(column) else np.zeros(1, np.int64)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `limit` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def words_of(column: pa.Array, kind: bytes = NOT_WHITE, fold: bool = False) -> Words:
    """Split each text into runs of bytes of `kind`; with `fold`, A-Z hash as a-z."""
    data, offsets = text_bytes(column)
    raw = data.tobytes()
    inside = np.frombuffer(raw.translate(kind), bool)
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    folded = np.frombuffer(raw.translate(LOWER), np.uint8) if fold else data
    hashes = SpanHashes(folded.astype(np.uint64) + np.uint64(1))(starts, ends)
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of `width` values, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        have += step
    return values


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The given words of `data` joined by one space."""
    if not len(starts):
        return b""
    sizes = ends - starts + 1
    at = np.cumsum(sizes) - sizes
    take = np.arange(int(sizes.sum())) + np.repeat(starts - at, sizes)
    take[at + sizes - 1] = 0
    out = data[take]
    out[at + sizes - 1] = 0x20
    return out[:-1].tobytes()


@dataclass
class Runs:
    """Windows of consecutive words, in runs that share an anchor.

    Window i starts at word starts[i] and hashes to hashes[i].  Run j holds windows
    first[j] to first[j + 1]; anchors[j] is the lowest hash of the short word runs
    inside each of its windows.  Equal windows have equal anchors in any text.
    """

    starts: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    anchors: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def anchored_runs(words: Words, width: int, gram: int) -> Runs:
    """Every window of `width` words, grouped by its lowest `gram`-word hash (winnowing)."""
    starts = np.flatnonzero(words.room() >= width)
    span = SpanHashes(words.hashes)
    grams = np.arange(max(0, len(words.starts) - gram + 1))
    lowest = sliding_min(span(grams, grams + gram), width - gram + 1)[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    return Runs(starts, span(starts, starts + width), np.append(first, len(starts)), lowest[first])
