"""Packing tokenised documents into training sequences of a fixed length.

Only documents longer than a sequence are cut. What is shorter than a sequence is
packed by hierarchical best fit: groups of pieces are packed on their own; bins
that are nearly full are done, the others become items of the next round, in
fewer groups, until one group is left or bins no longer combine.
"""

from __future__ import annotations

import array
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.llm.common import keep
from barspark.llm.shingles import batches_of_rows

# Items packed in one task, and the free tokens with which a bin counts as full.
GROUP_ITEMS, SLACK = 50_000, 8


class _WordIds(dict):
    """The token ids, as bytes, of strings without spaces or newlines; each is worked out once.

    The tokenizer never joins characters across white space, so a text's ids are
    those of its words. Words of Latin letters, with or without a closing point
    or comma, go straight to its merge model, which is much faster.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(0x250) if chr(c).isalpha()}

    def __missing__(self, word: str) -> bytes:
        low = word.lower()
        core = low.rstrip(".,")
        if core.isalpha() and max(core) < "ɐ":
            ids = [t.id for part in (core.translate(self.letters), low[len(core):]) if part
                   for t in self.model.tokenize(part)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = array.array("I", ids).tobytes()
        return found


def _pieces(path: str, length: int, end_id: int, most_words: int = 400_000):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = _WordIds(path), array.array("I", [end_id]).tobytes()
        for batch in batches_of_rows(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                words = (text.as_py() or "").replace("\n", " ").split(" ")
                ids = b"".join(map(known.__getitem__, words)) + end
                for n, at in enumerate(range(0, len(ids), 4 * length)):
                    piece = ids[at : at + 4 * length]
                    rows.append((doc_id, n, at // 4, len(piece) // 4, zlib.crc32(piece)))
                if len(known) > most_words:
                    known.clear()
            columns = list(zip(*rows, strict=True))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def best_fit(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item; the largest go first, each into the fullest bin that holds it."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    free: list[list[int]] = [[] for _ in range(room + 1)]
    open_sizes, n_bins = 0, 0  # bit i is set if a bin has i tokens free
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fits = open_sizes >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            number = free[left].pop()
            if not free[left]:
                open_sizes ^= 1 << left
        else:
            left, number, n_bins = room, n_bins, n_bins + 1
        bins[item], offsets[item] = number, room - left
        if left > size:
            free[left - size].append(number)
            open_sizes |= 1 << (left - size)
    return bins, offsets


def _packed(items: DataFrame, keys: list[str], room: int, groups: int, level: int) -> DataFrame:
    """``items`` (``keys``, size) with the bin and the offset that best fit within their group gives them."""
    kinds = dict(items.dtypes)

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(keys, kind="stable", na_position="last").reset_index(drop=True)
        bins, offsets = best_fit(rows["size"].to_numpy(), room)
        # Unique over all rounds and groups.
        rows["bin"] = (bins * groups + rows["part"].to_numpy()) * 64 + level
        rows["place"] = offsets
        return rows[[*keys, "size", "bin", "place"]]

    schema = ", ".join(f"{k} {kinds[k]}" for k in [*keys, "size"]) + ", bin long, place long"
    return items.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(groups))).groupBy("part").applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """The place of every row of ``docs`` (doc_id, text) in sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file that all executors can open.
    Returns a row per piece: doc_id, piece, start (tokens of its document before
    it), length, ids_crc32 (of its ids as little-endian 32-bit numbers),
    sequence_id and offset. Every document ends with ``end_id``; a null or empty
    text is that token alone. Rows that are equal are packed separately, ids may
    be null, and an empty table gives no rows.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    made = docs.select("doc_id", "text").mapInArrow(
        _pieces(tokenizer, length, end_id), "doc_id long, piece int, start long, length long, ids_crc32 long")
    copies = F.sequence(F.lit(1), F.col("count").cast("int"))
    pieces = keep(made.groupBy(*columns).count().select(*columns, F.explode(copies).alias("copy")), "pieces")
    keys = [*columns, "copy"]

    count, level = pieces.count(), 0
    groups = max(1, count // GROUP_ITEMS)
    packed = keep(_packed(pieces.withColumn("size", F.col("length")), keys, length, groups, level), "packed")
    placed = packed.select(*columns, "bin", F.col("place").alias("offset"))
    while groups > 1:
        bins = packed.groupBy("bin").agg(F.sum("size").alias("size"))
        left = keep(bins.where(F.col("size") < length - SLACK).withColumnRenamed("bin", "old"), "underfull")
        before, count = count, left.count()
        if not count or count > 0.95 * before:
            break
        groups, level = max(1, min(groups // 8, count // GROUP_ITEMS)), level + 1
        packed = keep(_packed(left, ["old"], length, groups, level), "packed")
        moves = packed.select(F.col("old").alias("bin"), F.col("bin").alias("into"), "place")
        placed = placed.join(moves, "bin", "left").select(
            *columns, F.coalesce("into", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("place", F.lit(0))).alias("offset"))
    return placed.select(*columns, F.col("bin").alias("sequence_id"), "offset")
