"""Finding and collapsing passages that repeat themselves over and over.

A run is a stretch of words with period q: words q apart are equal, from end to end,
and no neighbouring word goes on like that.

Short periods are found by comparing each word with the one q places on. For longer
ones only some positions are compared. At each scale of s words, s a power of two, a
position is chosen if the least hash of the s-word windows that start within s words
of it stands at either end. Equal surroundings of 2s words therefore choose equal
positions, so a run of period 3s to 6s has chosen positions exactly one period apart.
Pairs with equal surroundings propose periods, and each is followed word by word to
both ends of its run. Windows inside runs of a much shorter period are left out of
the choice: those runs are known by then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barspark.llm.shingles import batches_of_rows, mix

# The smallest scale, and the period from which on runs are looked for by chosen positions.
_SCALE = 8
_LONG = 3 * _SCALE
_NONE = np.uint64(2**64 - 1)


def _stretches(same: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]])))
    start, end = edges[::2], edges[1::2]
    long = end - start >= least
    return start[long], end[long]


def _matching(one: np.ndarray, two: np.ndarray) -> int:
    """How many values at the start of both arrays are equal."""
    at, step, most = 0, 64, min(len(one), len(two))
    while at < most:
        unlike = np.flatnonzero(one[at : at + step][: most - at] != two[at : at + step][: most - at])
        if len(unlike):
            return at + int(unlike[0])
        at, step = at + step, 2 * step
    return most


def _chosen(hashes: np.ndarray, scale: int) -> np.ndarray:
    """Positions at which the least of the ``scale`` + 1 hashes from there on comes first or last."""
    least, width = hashes, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((least != _NONE) & ((least == hashes[: len(least)]) | (least == hashes[scale:])))


def _proposed(chosen: np.ndarray, around: np.ndarray, scale: int) -> set[tuple[int, int]]:
    """(period, position) of chosen positions 3 to 6 scales apart whose surroundings agree for long enough."""
    context, left, step, found = around[chosen], np.arange(len(chosen)), 0, set()
    while len(left):
        step += 1
        left = left[left + step < len(chosen)]
        apart = chosen[left + step] - chosen[left]
        left, apart = left[apart < 6 * scale], apart[apart < 6 * scale]
        hit = (apart >= 3 * scale) & (context[left] == context[left + step])
        at, period = chosen[left[hit]], apart[hit]
        # In a run of three periods, the surroundings on one side agree as well.
        agree = np.zeros(len(at), bool)
        for other in (at - 2 * scale, at + 2 * scale):
            inside = (other >= 0) & (other + period < len(around))
            agree[inside] |= around[other[inside]] == around[other[inside] + period[inside]]
        found.update(zip(period[agree].tolist(), at[agree].tolist(), strict=True))
    return found


def find_runs(words: np.ndarray, longest: int, least: int = 24, repeats: int = 3) -> np.ndarray:
    """(start, length, period) of every run in ``words``, numbers that stand for words.

    Runs have ``least`` words and ``repeats`` periods (3 at the least) or more.
    None is longer than ``longest``. The period is the smallest one.
    """
    found = [np.empty((0, 3), np.int64)]
    for period in range(1, min(_LONG, longest // repeats + 1)):
        start, end = _stretches(words[period:] == words[:-period], max(least, repeats * period) - period)
        found.append(np.stack([start, end - start + period, np.full(len(start), period)], axis=1))
    hashes, width, scale = mix(words.astype(np.uint64) + np.uint64(1)), 1, _SCALE
    while longest >= 3 * repeats * scale:
        while width < scale:
            hashes, width = mix(hashes[:-width] * np.uint64(3) + hashes[width:]), 2 * width
        around = mix(hashes[:-scale] * np.uint64(3) + hashes[scale:])
        marked = hashes.copy()
        if scale >= least:
            for start, length, period in np.concatenate(found).tolist():
                if 3 * period <= scale <= length:
                    marked[start : start + length - scale + 1] = _NONE
        last, runs = (0, 0), []
        for period, at in sorted(_proposed(_chosen(marked, scale), around, scale)):
            if last[0] == period and at < last[1]:
                continue
            end = at + _matching(words[at:], words[at + period :])
            start = at - _matching(words[:at][::-1], words[: at + period][::-1])
            last = period, end
            if end - start + period >= max(least, repeats * period):
                runs.append((start, end - start + period, period))
        found.append(np.array(runs, np.int64).reshape(-1, 3))
        hashes, width, scale = around, 2 * scale, 2 * scale
    runs = np.concatenate(found)
    # Multiples of a period give the same stretch: keep the smallest.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def collapse_runs(docs: DataFrame, least: int = 24, repeats: int = 3) -> DataFrame:
    """The runs of words in every row of ``docs`` (doc_id, text), and the text with each of them collapsed.

    Words are stretches without white space. Runs have ``least`` words and
    ``repeats`` periods (3 at the least) or more. Returns doc_id, runs (start,
    length and period in words, by start, then period) and text: the words joined by
    a space, without those that any run repeats after its first period. Null texts
    count as empty and have no runs. Every row gives one row, ids may be null or
    repeat, other columns are ignored, and an empty table gives no rows.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of_rows(batches):
            texts = [(t or b"").split() for t in batch["text"].cast(pa.binary()).to_pylist()]
            numbers: dict[bytes, int] = {}
            # A number of its own after each text keeps runs inside.
            coded = np.concatenate([np.fromiter((numbers.setdefault(w, len(numbers)) for w in [*t, i]), np.int64, len(t) + 1)
                                    for i, t in enumerate(texts)])
            ends = np.cumsum([len(t) + 1 for t in texts])
            runs = find_runs(coded, max(map(len, texts)), least, repeats)
            of_text = np.searchsorted(ends, runs[:, 0], "right")
            listed: list[list[dict]] = [[] for _ in texts]
            for i, (start, length, period) in zip(of_text.tolist(), runs.tolist(), strict=True):
                start -= int(ends[i]) - len(texts[i]) - 1
                listed[i].append({"start": start, "length": length, "period": period})
            for words, own in zip(texts, listed, strict=True):
                own.sort(key=lambda r: (r["start"], r["period"]))
                if own:
                    kept = np.ones(len(words), bool)
                    for r in own:
                        kept[r["start"] + r["period"] : r["start"] + r["length"]] = False
                    words[:] = [words[k] for k in np.flatnonzero(kept)]
            yield pa.record_batch({"doc_id": batch["doc_id"], "runs": pa.array(listed, kind),
                                   "text": pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")
