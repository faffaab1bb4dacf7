"""Dropping lines that recur across documents: notices, menus, licences, passages.

Lines are parsed down a tree of fixed depth: first by their number of tokens, then
token by token over the leading ones. Tokens that hold a digit count as variable
(but for lines made of little else). Sentences that merely open alike end in the
same leaf too, so the later tokens are compared there, a quarter of them at a time:
a template is a leaf with two of the quarters, and the other two may vary. Lines of
a template that enough different documents hold are dropped from all of them.

Copies of one document must not count as different documents, or deduplicating
lines would empty all of them. Each group of near-duplicates is one family and
counts once, however many copies it has. Copies with too many edits to be
near-duplicates do not count either: the rest of their text, without the line in
question, is still like that of the largest family that holds the line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barspark.llm.common import computed, free_name, keep, maybe_in
from barspark.llm.near_duplicates import near_duplicates
from barspark.llm.shingles import batches_of_rows, flat_word_hashes, mix

_WITH_DIGIT = re.compile(r"(?<!\S)[^\s0-9]*[0-9]\S*")
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Bits that describe the text around a line, and the share of word pairs from which two such texts are alike.
# Unlike texts share next to none, and chance moves the estimate by 0.06.
AROUND_BITS, ALIKE = 256, 0.2
_AROUND = [f"around_{i}" for i in range(AROUND_BITS // 64)]
_QUARTERS = [f"quarter_{i}" for i in range(4)]
# A line as a whole, and the templates it has: its leaf with any two quarters.
_LINE = " ^ ".join(["leaf", *_QUARTERS])
_TEMPLATES = f"array_distinct(array({', '.join(f'leaf ^ {a} ^ {b}' for a, b in combinations(_QUARTERS, 2))}))"

_DIGIT = re.compile("[0-9]")


def _generalised(line: str) -> str:
    """The line with 0 for each token that holds a digit, unless these are most of it, as in a table of figures."""
    if not _DIGIT.search(line):
        return line
    general, changed = _WITH_DIGIT.subn("0", line)
    return general if 2 * changed <= len(line.split()) else line


class _LeastOfLines:
    """The least hash of each line's word pairs, for one hash function after another.

    Lines of about the same length are compared side by side, the shorter ones with
    their last pair repeated: most lines are too short to be worth a step each.
    """

    def __init__(self, pairs: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> None:
        unit = 1 << np.maximum(np.frexp(counts)[1] - 2, 0)
        widths = -(-counts // unit) * unit
        order = np.argsort(widths, kind="stable")
        self.back, self.least = np.argsort(order), np.empty(len(starts), np.uint32)
        blocks, at = [], 0
        for width, first, n in zip(*np.unique(widths[order], return_index=True, return_counts=True)):
            lines = order[first : first + n]
            block = pairs[starts[lines] + np.minimum(np.arange(width)[:, None], counts[lines] - 1)]
            blocks.append((block.T if width > n else block, int(width > n), self.least[first : first + n]))
        self.pairs = np.concatenate([block.ravel() for block, _, _ in blocks])
        self.hashed, self.blocks = np.empty_like(self.pairs), []
        for block, axis, least in blocks:
            self.blocks.append((self.hashed[at : at + block.size].reshape(block.shape), axis, least))
            at += block.size

    def under(self, factor: np.uint32, shift: np.uint32) -> np.ndarray:
        np.add(np.multiply(self.pairs, factor, out=self.hashed), shift, out=self.hashed)
        for block, axis, least in self.blocks:
            np.minimum.reduce(block, axis=axis, out=least)
        return self.least[self.back]


class _Parsed:
    """The lines of a batch of texts as numbers: the leaf each falls in (0 for lines without a word) and its quarters.

    The quarters divide the tokens after the leading ones; a quarter without a token is 0.
    """

    def __init__(self, texts: list[str | None], depth: int) -> None:
        split = [[_generalised(line) for line in (t or "").split("\n")] for t in texts]
        self.line_ends = np.cumsum([0, *map(len, split)])
        self.words, ends = flat_word_hashes(pa.array([line for lines in split for line in lines], pa.string()))
        self.ends, self.counts = ends, np.diff(ends)
        count = self.counts
        place = np.arange(len(self.words)) - np.repeat(ends[:-1], count)
        placed = mix(self.words + (place.astype(np.uint64) + np.uint64(1)) * _STEP)
        through = np.append(np.uint64(0), np.cumsum(placed))
        later = np.maximum(count - depth, 0)
        cuts = [ends[1:] - later + (later * i + 3) // 4 for i in range(5)]
        lead = through[cuts[0]] - through[ends[:-1]]
        self.leaves = np.where(count > 0, mix(lead + count.astype(np.uint64)), np.uint64(0)).view(np.int64)
        self.quarters = [np.where(b > a, mix(through[b] - through[a] + np.uint64(i)) >> np.uint64(32), np.uint64(0))
                         .astype(np.int64) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]

    def around(self, lines: np.ndarray, of_text: np.ndarray) -> np.ndarray:
        """For each of ``lines``, all that have words, one bit per MinHash value of the word pairs in the rest of its text."""
        if not len(lines):
            return np.empty((0, len(_AROUND)), np.int64)
        pairs = mix(self.words * np.uint64(3) + np.roll(self.words, -1))
        pairs[self.ends[lines + 1] - 1] = self.words[self.ends[lines + 1] - 1]
        least_of_lines = _LeastOfLines((pairs >> np.uint64(32)).astype(np.uint32), self.ends[lines], self.counts[lines])
        new_text = np.diff(of_text, prepend=-1) != 0
        first, text = np.flatnonzero(new_text), np.cumsum(new_text) - 1
        rng, none = np.random.default_rng(2025), np.uint32(2**32 - 1)
        bits = np.empty((AROUND_BITS, len(lines)), np.uint8)
        for i, (factor, shift) in enumerate(rng.integers(0, 2**32, (AROUND_BITS, 2), dtype=np.uint32)):
            low = least_of_lines.under(factor | np.uint32(1), shift)
            least = np.minimum.reduceat(low, first)[text]
            here = low == least
            others = np.minimum.reduceat(np.where(here, none, low), first)[text]
            bits[i] = mix(np.where(here, others, least) + np.uint64(i << 32)) & np.uint64(1)
        return np.ascontiguousarray(np.packbits(bits, axis=0).T).view(np.int64)


def row_key() -> Column:
    """A number for the id and text of a row."""
    return F.xxhash64("doc_id", "text")


def recurring_lines(docs: DataFrame, depth: int = 8, min_documents: int = 3, passage: int = 50) -> DataFrame:
    """The places, from 0, of the lines that recur across ``docs`` (doc_id, text), for each row that holds any.

    Ids may be null or repeat, so a row is named by the ``row_key`` of its id and text.

    A line recurs if one of its templates does, and a template if its lines come from at least ``min_documents`` families
    of documents. Further copies neither add to that number nor outweigh it.
    Lines of ``passage`` words or more hardly agree by chance and recur from two
    families on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of_rows(batches):
            parsed = _Parsed(batch.column("text").to_pylist(), depth)
            of_text = np.repeat(np.arange(batch.num_rows), np.diff(parsed.line_ends))
            lines = np.flatnonzero(parsed.leaves)
            at, around = pa.array(of_text[lines]), parsed.around(lines, of_text[lines])
            yield pa.RecordBatch.from_arrays(
                [pa.array(parsed.leaves[lines]),
                 pa.array(parsed.counts[lines] >= passage), batch.column("row").take(at),
                 pa.array((lines - parsed.line_ends[of_text[lines]]).astype(np.int32)),
                 *(pa.array(q[lines]) for q in parsed.quarters), *(pa.array(np.ascontiguousarray(c)) for c in around.T)],
                ["leaf", "long", "row", "place", *_QUARTERS, *_AROUND])

    rows = docs.select(row_key().alias("row"), "text")
    held = keep(rows.mapInArrow(run, "leaf long, long boolean, row long, place int, "
                            + ", ".join(f"{c} long" for c in [*_QUARTERS, *_AROUND])), "lines")
    enough = F.col("count") >= F.when(F.col("long"), min(2, min_documents)).otherwise(min_documents)
    common = held.groupBy("leaf", "long").count().where(enough).select("leaf")
    families = near_duplicates(rows.withColumnRenamed("row", "doc_id"), length=2).select(
        F.col("doc_id").alias("row"), F.col("component_id").alias("family")).distinct()
    # Equal lines of a family are one row before they are listed under each of their templates.
    same = keep(held.join(common, "leaf", "left_semi").join(families, "row").groupBy("leaf", *_QUARTERS, "long", "family")
                .agg(F.count("*").alias("n"), F.any_value(F.struct(*_AROUND)).alias("around")), "same-lines")
    holders = keep(same.select(F.explode(F.expr(_TEMPLATES)).alias("template"), "long", "family", "n", "around")
                   .groupBy("template", "long", "family")
                   .agg(F.sum("n").alias("n"), F.any_value("around").alias("around")), "holders")
    largest = holders.groupBy("template").agg(
        F.max_by(F.struct("family", "around"), F.struct("n", "family")).alias("largest"))
    unlike_bits = F.expr(" + ".join(f"bit_count(around.{c} ^ largest.around.{c})" for c in _AROUND))
    counted = (F.col("family") == F.col("largest.family")) | (unlike_bits > AROUND_BITS * (1 - ALIKE) / 2)
    counts = holders.join(largest, "template").where(counted).groupBy("template", "long").count()
    recurring = counts.where(enough).select("template")
    lines = keep(same.selectExpr(f"{_LINE} AS line", f"{_TEMPLATES} AS templates").distinct()
                 .select("line", F.explode("templates").alias("template")).join(recurring, "template", "left_semi")
                 .select("line").distinct(), "recurring-lines")
    return (held.selectExpr("row", "place", f"{_LINE} AS line").join(lines, "line")
            .groupBy("row").agg(F.collect_set("place").alias("places")))


def drop_recurring_lines(docs: DataFrame, depth: int = 8, min_documents: int = 3,
                         count_as: str | None = None) -> DataFrame:
    """``docs`` with all its columns, without the lines of ``text`` that recur across documents.

    ``count_as`` names a further column with the number of lines each row lost.
    All rows stay, even if none of their lines does. Null texts stay null, lines
    without a word are never dropped, ids may be null or repeat, and an empty
    table gives no rows.
    """
    key, drop, lines = (free_name(docs, name) for name in ("row_key", "places", "lines"))
    found = keep(recurring_lines(docs, depth, min_documents).toDF(key, drop), "recurring")
    # Only texts that may lose a line meet the places of those lines; the others stay where they are.
    some, none = maybe_in(docs.withColumn(key, row_key()), key, found.select(key))
    split = computed(some.join(found, key, "left"), *docs.columns, drop, **{lines: F.split("text", "\n")})
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop)
    text = F.when(F.col(drop).isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda place: F.get(lines, place)), "\n"))
    dropped = F.coalesce(F.array_size(drop), F.lit(0)).cast("long")
    shorter, unchanged = split.withColumns({"text": text, key: dropped}), none.withColumn(key, F.lit(0).cast("long"))
    both = shorter.select(*docs.columns, key).union(unchanged.select(*docs.columns, key))
    return both.withColumnRenamed(key, count_as) if count_as else both.drop(key)
