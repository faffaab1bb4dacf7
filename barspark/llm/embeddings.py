"""Exact near-duplicates among embedding vectors by dual traversal of cover trees.

Distances are angles. Vectors are placed in blocks of bounded size around pivots,
and each block gets a cover tree, built once: nested levels of nodes whose radii
halve from level to level, down to half the link angle, so that all members of a
lowest node are linked with each other. Two trees are compared from the top down.
A pair of nodes is left out if its centres are too far apart for any members to
be linked, and settled at once if they are so close that all are. Pairs of blocks
are left out by the same rule before any vector is sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.llm.common import keep
from barspark.llm.graph import components

# Keeps bounds on angles safe from rounding.
_SAFE = 1e-6
# Rows whose cosines with a whole block are held in memory at a time.
_STEP = 512
# Pairs held in memory at a time, and how many below one pair of nodes are worth a matrix product of their own.
_CELLS, _MANY = 1 << 21, 1 << 12


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _matrix(rows: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), width)


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _cover(x: np.ndarray, radius: float) -> np.ndarray:
    """For each row, the first row within ``radius`` of it that is a centre; rows near no earlier centre are centres."""
    centre, left = np.empty(len(x), np.int64), np.arange(len(x))
    while len(left):
        near = x[left[:_STEP]] @ x[left].T >= np.cos(radius)
        alone, taken = near.sum(axis=1) < 2, np.zeros(len(left), bool)
        for i in range(len(near)):
            if taken[i]:
                continue
            own = np.array([i]) if alone[i] else np.flatnonzero(near[i] & ~taken)
            centre[left[own]] = left[i]
            centre[left[i]] = left[i]
            taken[own] = taken[i] = True
        left = left[~taken]
    return centre


def _groups(labels: np.ndarray) -> list[np.ndarray]:
    """The positions of each label, in order of the labels."""
    order = np.argsort(labels, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)


def _levels(x: np.ndarray, link: float) -> np.ndarray:
    """The centre (row number) of each row at every level, from the root down to half the link angle."""
    levels, radius = [np.zeros(len(x), np.int64)], link / 2
    while 2 * radius < np.pi:
        radius *= 2
    while radius > link / 4 + _SAFE:
        centre = np.arange(len(x))
        for rows in _groups(levels[-1]):
            if len(rows) > 1:
                centre[rows] = rows[_cover(x[rows], radius - _SAFE)]
        levels.append(centre)
        radius /= 2
    return np.stack(levels)


class _Tree:
    """A block's vectors and, for each level, its nodes: centre, covering radius, size, and the nodes below them."""

    def __init__(self, x: np.ndarray, levels: np.ndarray) -> None:
        self.x, self.rough, self.lowest = x, x.astype(np.float32), levels[-1]
        self.centres, self.radius, self.size, self.below, self.first = [], [], [], [], []
        for level, centre in enumerate(levels):
            nodes, self.node = np.unique(centre, return_inverse=True)
            radius = np.zeros(len(nodes))
            np.maximum.at(radius, self.node, _angle(np.einsum("ij,ij->i", x, x[centre])))
            self.centres.append(nodes)
            self.radius.append(radius)
            self.size.append(np.bincount(self.node))
            below = np.unique(levels[level + 1]) if level + 1 < len(levels) else np.arange(len(x))
            above = np.searchsorted(nodes, centre[below])
            self.below.append(np.argsort(above, kind="stable"))
            self.first.append(np.concatenate([[0], np.cumsum(np.bincount(above))]))

    def under(self, level: int, node: int) -> np.ndarray:
        """The nodes below one; below a lowest node, its vectors."""
        return self.below[level][self.first[level][node] : self.first[level][node + 1]]

    def count(self, level: int, nodes: np.ndarray) -> np.ndarray:
        return self.first[level][nodes + 1] - self.first[level][nodes]


def _cosines(x: np.ndarray, i: np.ndarray, y: np.ndarray, j: np.ndarray) -> np.ndarray:
    parts = [np.einsum("ij,ij->i", x[i[at : at + _STEP]], y[j[at : at + _STEP]]) for at in range(0, len(i), _STEP)]
    return np.concatenate([np.empty(0), *parts])


def _portions(a: _Tree, b: _Tree, level: int, p: np.ndarray, q: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """All pairs below the node pairs (p, q), in portions, and the position of the pair that each is below."""
    n_a, n_b = a.count(level, p), b.count(level, q)
    for rows in _groups(np.cumsum(n_a * n_b) // _CELLS):
        n = n_a[rows] * n_b[rows]
        pair = np.repeat(rows, n)
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
        yield (a.below[level][a.first[level][p[pair]] + nth // n_b[pair]],
               b.below[level][b.first[level][q[pair]] + nth % n_b[pair]], pair)


def _near(a: _Tree, b: _Tree, level: int, i: np.ndarray, j: np.ndarray, link: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of the nodes ``i`` with the nodes ``j`` that may hold links, in portions.

    Products in single precision rule out most; their largest possible error is allowed for.
    """
    x, y = a.rough[a.centres[level][i]], b.rough[b.centres[level][j]]
    reach_a, reach_b, error = a.radius[level][i], b.radius[level][j], x.shape[1] * 2.0**-22

    def least(reach: np.ndarray) -> np.ndarray:
        return (np.cos(np.minimum(np.pi, link + reach + _SAFE)) - error).astype(np.float32)

    widest, step = least(reach_a + reach_b.max())[:, None], max(1, _CELLS // len(y))
    for at in range(0, len(x), step):
        between = x[at : at + step] @ y.T
        cells = np.flatnonzero(between >= widest[at : at + step])
        row, column = cells // len(y), cells % len(y)
        near = between.ravel()[cells] >= least(reach_a[at + row] + reach_b[column])
        yield i[at + row[near]], j[column[near]]


def _lowest_pairs(a: _Tree, b: _Tree, same: bool, link: float, level: int, i: np.ndarray,
                  j: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of different lowest nodes below the node pairs (i, j) that may hold links, and the angles between centres."""
    angle = _angle(_cosines(a.x, a.centres[level][i], b.x, b.centres[level][j]))
    near = angle <= link + a.radius[level][i] + b.radius[level][j] + _SAFE
    i, j = i[near], j[near]
    if level == len(a.centres) - 1:
        yield i, j, angle[near]
        return
    many = a.count(level, i) * b.count(level, j) > _MANY
    for p, q in zip(i[many], j[many], strict=True):
        for low_a, low_b in _near(a, b, level + 1, a.under(level, p), b.under(level, q), link):
            once = _once(a, level + 1, low_a, low_b) if same and p == q else slice(None)
            yield from _lowest_pairs(a, b, same, link, level + 1, low_a[once], low_b[once])
    i, j = i[~many], j[~many]
    for low_a, low_b, pair in _portions(a, b, level, i, j):
        once = (i[pair] != j[pair]) | _once(a, level + 1, low_a, low_b) if same else slice(None)
        yield from _lowest_pairs(a, b, same, link, level + 1, low_a[once], low_b[once])


def _once(tree: _Tree, level: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs of nodes of one tree count: each once, and a node with itself if there are different nodes below it."""
    return (i < j) | ((i == j) & (tree.size[level][i] > 1) & (level < len(tree.centres) - 1))


def _connect(labels: np.ndarray, u: np.ndarray, v: np.ndarray) -> None:
    """Give the rows ``u`` and ``v`` of each link, and all that have their labels, the same label."""
    while ((one := labels[u]) != (two := labels[v])).any():
        low = np.minimum(one, two)
        np.minimum.at(labels, one, low)
        np.minimum.at(labels, two, low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _links(a: _Tree, b: _Tree, same: bool, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between two blocks, or in one: their number for each row of ``a``, then of ``b``, and a row it is connected with."""
    link, last, shift = float(np.arccos(cosine)), len(a.centres) - 1, 0 if same else len(a.x)
    links, labels = np.zeros(shift + len(b.x), np.int64), np.arange(shift + len(b.x))
    of_a, of_b = links[: len(a.x)], links[shift:]
    if same:
        labels = a.lowest.copy()
        links += a.size[last][a.node] - 1
    # Nodes too wide to rule out anything at right angles are passed over.
    level = next((n for n in range(last) if link + a.radius[n].max() + b.radius[n].max() < np.pi / 2), last)
    for i, j in _near(a, b, level, np.arange(len(a.centres[level])), np.arange(len(b.centres[level])), link):
        once = _once(a, level, i, j) if same else slice(None)
        for p, q, angle in _lowest_pairs(a, b, same, link, level, i[once], j[once]):
            whole = angle + a.radius[last][p] + b.radius[last][q] < link - _SAFE
            if whole.any():
                one, two = p[whole], q[whole]
                of_a += np.bincount(one, b.size[last][two], len(a.size[last])).astype(np.int64)[a.node]
                of_b += np.bincount(two, a.size[last][one], len(b.size[last])).astype(np.int64)[b.node]
                _connect(labels, a.centres[last][one], shift + b.centres[last][two])
            p, q = p[~whole], q[~whole]
            many = a.size[last][p] * b.size[last][q] > _MANY
            for one, two in zip(p[many], q[many], strict=True):
                own, other = a.under(last, one), b.under(last, two)
                for at in range(0, len(own), _STEP):
                    rows = own[at : at + _STEP]
                    found = a.x[rows] @ b.x[other].T >= cosine
                    of_a[rows] += found.sum(axis=1)
                    of_b[other] += found.sum(axis=0)
                    if found.any():
                        # The members of a lowest node are linked with each other, so one link connects all.
                        row, column = np.unravel_index(found.argmax(), found.shape)
                        _connect(labels, rows[[row]], shift + other[[column]])
            for one, two, _ in _portions(a, b, last, p[~many], q[~many]):
                found = _cosines(a.x, one, b.x, two) >= cosine
                if found.any():
                    of_a += np.bincount(one[found], minlength=len(of_a))
                    of_b += np.bincount(two[found], minlength=len(of_b))
                    _connect(labels, one[found], shift + two[found])
    return links, labels


def _vectors(vectors: DataFrame) -> DataFrame:
    """One row per id whose vector is neither null nor zero and holds only finite numbers."""
    sound = F.expr("forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('infinity')) "
                   "and exists(embedding, v -> v <> 0)")
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    return vectors.where(F.col("vec_id").isNotNull() & sound).select(
        "vec_id", F.col("embedding").cast(kind).alias("embedding")).dropDuplicates(["vec_id"])


def _blocks(clean: DataFrame, width: int, count: int, cosine: float, block_rows: int) -> DataFrame:
    """The cover tree of each block, one row per block: its pivot, the angle around it, ids, vectors and levels."""
    chosen = clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(1, count // block_rows)).toArrow()
    pivots = _unit(_matrix(chosen["embedding"], width))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [(_unit(_matrix(batch.column("embedding").slice(at, _STEP), width)) @ pivots.T).argmax(axis=1)
                    for at in range(0, len(batch), _STEP)]
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "embedding": batch.column("embedding"),
                                   "pivot": pa.array(np.concatenate([np.empty(0, np.int64), *best]), pa.int64())})

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        # Vectors are sent as they were given, which takes half the room if they are in single precision.
        given, pivot = _matrix(table["embedding"], width), table["pivot"][0].as_py()
        x = _unit(given)
        return pa.table({
            "pivot": pa.array([pivot], pa.int64()), "part": pa.array([table["part"][0].as_py()], pa.int64()),
            "centre": pa.array([pivots[pivot].tolist()], pa.list_(pa.float64())),
            "radius": pa.array([float(_angle(x @ pivots[pivot]).max())]),
            "ids": pa.array([table["vec_id"].to_numpy().astype(np.int64).tobytes()]), "x": pa.array([given.tobytes()]),
            "levels": pa.array([_levels(x, float(np.arccos(cosine))).astype(np.int32).tobytes()])})

    kind = dict(clean.dtypes)["embedding"]
    placed = keep(clean.mapInArrow(assign, f"vec_id long, embedding {kind}, pivot long"), "vectors")
    # A pivot with many vectors has several blocks. There is one pivot for ``block_rows`` vectors, so this table is small.
    parts = placed.groupBy("pivot").agg(F.ceil(F.count("*") / (2 * block_rows)).alias("parts"))
    blocks = placed.join(F.broadcast(parts), "pivot").select(
        "vec_id", "embedding", "pivot", F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part"))
    return keep(blocks.groupBy("pivot", "part").applyInArrow(
        build, "pivot long, part long, centre array<double>, radius double, ids binary, x binary, levels binary"),
        "vector-blocks").withColumn("block", F.struct("pivot", "part"))


def _near_blocks(blocks: DataFrame, pivots: int, link: float) -> DataFrame:
    """Pairs of blocks (low, high), each once and with itself, between which there may be links."""
    tops = blocks.select("block", "pivot", "centre", "radius")
    toward = tops.select("block", "centre", "radius", F.explode(F.sequence(F.lit(0), F.lit(pivots - 1))).alias("pivot"))
    other = tops.select("pivot", *[F.col(c).alias(f"other_{c}") for c in ("block", "centre", "radius")])
    cosine = F.expr("aggregate(zip_with(centre, other_centre, (a, b) -> a * b), 0d, (s, v) -> s + v)")
    angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))
    return toward.join(other, "pivot").where("block <= other_block").where(
        angle <= link + F.col("radius") + F.col("other_radius") + 2 * _SAFE).select(
        F.col("block").alias("low"), F.col("other_block").alias("high"))


def linked_vectors(vectors: DataFrame, cosine: float = 0.9, block_rows: int = 32768) -> DataFrame:
    """Links between the rows of ``vectors`` (vec_id, embedding) whose cosine is at least ``cosine``.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable over links, itself included) and kept (vec_id =
    component_id). Vectors that are null or zero, hold null or non-finite numbers
    or differ in length from most are linked with nothing, and so are rows without
    an id. Rows that repeat an id count once. An empty table gives no rows.

    A block holds at most about twice ``block_rows`` vectors, at any size of the
    table, and fewer if they are long or the table is small. Vectors that are all nearly at right angles leave no pair of blocks out,
    so the work on those grows with the square of their number.
    """
    ids, clean = vectors.select("vec_id"), _vectors(vectors)
    width = clean.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    width, count = width["width"], width["count"]
    block_rows = max(1, min(block_rows, (1 << 22) // max(1, width), max(4096, count // 12)))
    blocks = _blocks(clean.where(F.size("embedding") == width), width, count, cosine, block_rows)
    pairs = _near_blocks(blocks, max(1, count // block_rows), float(np.arccos(cosine)))
    sides = pairs.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    sent = sides.join(blocks.select("block", "ids", "x", "levels"), "block").select("low", "high", "ids", "x", "levels")

    kind = np.float32 if dict(clean.dtypes)["embedding"] == "array<float>" else np.float64

    def compare(table: pa.Table) -> pa.Table:
        names, trees = [], []
        for row in table.select(["ids", "x", "levels"]).to_pylist():
            names.append(np.frombuffer(row["ids"], np.int64))
            trees.append(_Tree(_unit(np.frombuffer(row["x"], kind).reshape(-1, width)),
                               np.frombuffer(row["levels"], np.int32).reshape(-1, len(names[-1])).astype(np.int64)))
        links, labels = _links(trees[0], trees[-1], len(trees) == 1, cosine)
        ids, linked = np.concatenate(names), np.flatnonzero(links)
        return pa.table({"vec_id": ids[linked], "links": links[linked], "linked": ids[labels[linked]]})

    found = keep(sent.groupBy("low", "high").applyInArrow(compare, "vec_id long, links long, linked long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(found.where("vec_id <> linked").select(F.col("vec_id").alias("a"), F.col("linked").alias("b")))
    component = F.coalesce("component", "vec_id")
    return (ids.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))
