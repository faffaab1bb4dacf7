"""Hashes of words and word shingles, computed for whole Arrow batches of text at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_PIECE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int = _PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    both = np.stack([np.full(n, _BASE), np.full(n, _INVERSE)])
    both[:, 0] = 1
    return tuple(np.multiply.accumulate(both, axis=1))


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """For each text, a 64-bit hash of each of its words in order; A to Z count as lower case, null as empty."""
    hashes, ends = flat_word_hashes(texts)
    return np.split(hashes, ends[1:-1]) if len(texts) else []


def flat_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' words in one array, and where each text's begin and end in it."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or ends[-1] == ends[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    hashes, starts, at, stop = [], [], int(ends[0]), int(ends[-1])
    up, down = _powers()
    going = -1  # where a word starts that the last piece broke off
    while at < stop:  # in pieces, so that memory stays bounded for texts and words of any length
        end = min(at + _PIECE, stop)
        part = data[at:end]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~((part == 32) | ((part >= 9) & (part <= 13)))
        cut = np.zeros(len(part) + 1, bool)
        borders = ends[np.searchsorted(ends, at) : np.searchsorted(ends, end, "right")] - at
        cut[borders] = True
        first = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
        last = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:]))
        low = part + 32 * ((part >= 65) & (part <= 90)).astype(np.uint8) + np.uint8(1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(low * up[: len(part)], out=sums[1:])
        found, begin = (sums[last + 1] - sums[first]) * down[first], first + at
        if going >= 0 and inside[1] and not cut[0]:
            # The word goes on here: its hash is a sum over all of its bytes.
            hashes[-1][-1:] += found[:1] * np.uint64(pow(int(_BASE), at - going, 2**64))
            begin[0] = going
            found, begin = found[1:], begin[1:]
        if len(begin):
            hashes.append(found)
            starts.append(begin)
        going = int(starts[-1][-1]) if starts and inside[-2] else -1
        at = end
    if not starts:
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    return mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(starts), ends)


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``length`` words; of fewer words, one run of them all."""
    length = min(length, len(words))
    if not length:
        return words
    runs = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        runs = mix(runs * np.uint64(3) + words[i : len(words) - length + 1 + i])
    runs.sort()
    return runs[np.append(True, runs[1:] != runs[:-1])]


def batches_of_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made from one stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
