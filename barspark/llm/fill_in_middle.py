"""Rearranging documents so that a model learns to fill in a missing middle.

A document is cut twice, at ends of its units: runs of Latin letters, and every
other character by itself. The ends are held as a compressed set of positions, in
containers for 65,536 characters each: a sorted array where there are few, runs
where they follow one another, else a bitmap. Running totals over the containers
lead to the one that holds the wanted cut, and a search inside it gives the place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barspark.llm.shingles import batches_of_rows

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_CONTAINER = 1 << 16
_MOST_IN_ARRAY = 4096


class _Array:
    """Few positions, in order."""

    def __init__(self, places: np.ndarray) -> None:
        self.places = places.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.places[k])


class _Runs:
    """Positions that follow one another, as the first of each run and the number of those before it."""

    def __init__(self, places: np.ndarray, first: np.ndarray) -> None:
        self.first, self.before = places[first].astype(np.uint16), first

    def select(self, k: int) -> int:
        run = np.searchsorted(self.before, k, "right") - 1
        return int(self.first[run]) + k - int(self.before[run])


class _Bitmap:
    """Many scattered positions, as one bit each and the number of those in every 64 bits and before."""

    def __init__(self, places: np.ndarray) -> None:
        bits = np.zeros(_CONTAINER, np.uint8)
        bits[places] = 1
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.totals = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.totals, k, "right"))
        before = int(self.totals[word - 1]) if word else 0
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[k - before])


class UnitEnds:
    """Where the units of ``text`` end, in characters; ``len`` gives their number."""

    def __init__(self, text: str) -> None:
        self.containers, self.totals = [], [0]
        for at in range(0, len(text), _CONTAINER):
            codes = np.frombuffer(text[at : at + _CONTAINER + 1].encode("utf-32-le", "surrogatepass"), np.uint32)
            letter = (codes | 32) - np.uint32(97) < 26
            last = ~letter[:_CONTAINER]
            last[: len(letter) - 1] |= ~letter[1:]
            if len(letter) <= _CONTAINER:
                last[-1] = True
            places = np.flatnonzero(last)
            self.containers.append(self._container(places))
            self.totals.append(self.totals[-1] + len(places))

    @staticmethod
    def _container(places: np.ndarray) -> _Array | _Runs | _Bitmap:
        first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        if 2 * len(first) < min(len(places), _MOST_IN_ARRAY):
            return _Runs(places, first)
        return _Array(places) if len(places) <= _MOST_IN_ARRAY else _Bitmap(places)

    def __len__(self) -> int:
        return self.totals[-1]

    def after(self, units: int) -> int:
        """The number of characters in the first ``units`` units."""
        if not units:
            return 0
        container = int(np.searchsorted(self.totals, units)) - 1
        return container * _CONTAINER + self.containers[container].select(units - 1 - self.totals[container]) + 1


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) as prefix, suffix and middle, with a mark before each.

    Returns doc_id, n (units of the text), form, prefix_chars, middle_chars and
    output. Of 100 documents, ``percent`` are rearranged: ``suffix_first`` of 100
    of these have the form "spm", with the suffix first, the others "psm". All
    others, empty texts and texts that contain a mark are "plain": they stay as
    they are, and both numbers of characters are null. Cuts and forms depend on
    ``seed``, doc_id and the text alone, so reruns agree and rows that are equal
    get equal results. Null texts count as empty, all null ids count as one id, and
    an empty table gives no rows.
    """
    def rearranged(doc_id: int | None, text: str) -> tuple:
        ends = UnitEnds(text)
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        one, two, change, order = (int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12))
        if not text or change % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            return len(ends), "plain", None, None, text
        a, b = sorted(ends.after(cut % (len(ends) + 1)) for cut in (one, two))
        if order % 100 < suffix_first:
            return len(ends), "spm", a, b - a, f"{SUFFIX}{text[b:]}{PREFIX}{text[:a]}{MIDDLE}{text[a:b]}"
        return len(ends), "psm", a, b - a, f"{PREFIX}{text[:a]}{SUFFIX}{text[b:]}{MIDDLE}{text[a:b]}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of_rows(batches):
            made = [rearranged(i, t or "") for i, t in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)]
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*made, strict=True), types, strict=True))],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` in ``form`` from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    moved = [F.when(form == name, F.concat(*[F.get(parts, F.lit(i)) for i in places])) for name, places in order.items()]
    return F.when(form == "plain", output).otherwise(F.coalesce(*moved))
