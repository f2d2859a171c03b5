"""Words and shingles of whole text batches as 64-bit hashes, computed with numpy.

A word is a run of characters other than white space (space, tab, line feed,
vertical tab, form feed, carriage return), with A-Z folded to lower case.  The
functions take an Arrow string array and work on its flat UTF-8 buffer, so the
cost per text is a few vector operations instead of Python work per word.  Null
texts count as empty.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 17
SHINGLE_WORDS = 5

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (shift and multiply rounds)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@cache
def _byte_values() -> np.ndarray:
    """A random-looking odd number per byte; white space adds nothing to a hash."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE)) | _U(1)
    values[WHITE] = 0
    return values


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    tables = []
    for factor in (_BASE, inverse):
        table = np.full(length, factor, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


@dataclass
class Words:
    """Words of a batch: hash and byte position of each, and the first word of each text.

    ``bounds`` has one entry more than there are texts: text ``i`` holds the
    words ``bounds[i]`` to ``bounds[i + 1]``.  ``data`` is the flat UTF-8 buffer
    and ``offsets`` the first byte of each text in it.
    """

    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that holds each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The flat UTF-8 bytes of a string array and the offsets of its texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return flat, offsets - offsets[0]


def _segments(data: np.ndarray, white: np.ndarray):
    """Ranges of about SEGMENT_BYTES that end behind white space, so no word is cut."""
    start = 0
    while start < len(data):
        end = min(start + SEGMENT_BYTES, len(data))
        if end < len(data):
            step = 4096
            found = white[data[end - step:end]].nonzero()[0]
            if len(found):
                end += int(found[-1]) + 1 - step
            else:
                while end < len(data) and not white[data[end - 1]]:
                    end += 1
        yield start, end
        start = end


def split_words(texts: pa.Array | pa.ChunkedArray, separators: np.ndarray = WHITE,
                fold: np.ndarray = LOWER) -> Words:
    """Hash every word of every text; ``separators`` flags the bytes between words."""
    data, offsets = utf8(texts)
    values = np.where(separators, _U(0), _byte_values())
    hashes, positions = [], []
    for start, end in _segments(data, separators):
        piece = fold[data[start:end]]
        inside = ~separators[piece]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begun = offsets[np.searchsorted(offsets, start):np.searchsorted(offsets, end)] - start
        first[begun] = inside[begun]
        at = first.nonzero()[0]
        if not len(at):
            continue
        powers, inverses = _powers(max(SEGMENT_BYTES, 1 << (len(piece) - 1).bit_length()))
        sums = np.add.reduceat(values[piece] * powers[:len(piece)], at)
        hashes.append(mix(sums * inverses[at]))
        positions.append(at + start)
    found = np.concatenate(positions) if positions else np.zeros(0, np.int64)
    return Words(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), found,
                 np.searchsorted(found, offsets), data, offsets)


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the bounds of each text's runs.

    A text with fewer words has one run, the whole text; an empty one has none.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    if not out_bounds[-1]:
        return np.zeros(0, np.uint64), out_bounds
    factors = [_U(pow(_BASE, 2 * k + 3, 1 << 64)) for k in range(size)]
    runs = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k, factor in enumerate(factors):
        runs += hashes[k:len(runs) + k] * factor
    out = np.empty(out_bounds[-1], np.uint64)
    long = counts >= size
    kept = np.zeros(len(runs) + 1, np.int32)
    np.add.at(kept, bounds[:-1][long], 1)
    np.add.at(kept, bounds[1:][long] - size + 1, -1)
    target = np.ones(len(out), bool)
    short = ((counts > 0) & ~long).nonzero()[0]
    target[out_bounds[short]] = False
    out[target] = runs[np.cumsum(kept[:-1]) > 0]
    for i in short:
        words = hashes[bounds[i]:bounds[i + 1]]
        out[out_bounds[i]] = (words * np.array(factors[:len(words)])).sum() + _U(len(words))
    return mix(out), out_bounds


def distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, with new bounds."""
    hashes = hashes.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start > 1:
            hashes[start:end].sort()
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    inner = bounds[:-1]
    first[inner[inner < len(hashes)]] = True
    return hashes[first], np.concatenate([[0], np.cumsum(first)])[bounds]


def byte_batches(batches, limit: int = 4 << 20):
    """Split Arrow record batches so that each piece's buffers hold about ``limit`` bytes."""
    for batch in batches:
        step = max(1, int(batch.num_rows * limit / max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)
