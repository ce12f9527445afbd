"""Near-duplicate vectors by an epsilon grid order join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmart.llm.common import read, stored
from filingmart.llm.components import connected_components

#: Leading principal dimensions that span the grid, and those that bound a cosine before it is computed in full.
GRID_DIMENSIONS, OUTLINE_DIMENSIONS = 4, 16
#: Vectors that fit the principal directions. They decide how much is skipped, never what is linked.
FIT_VECTORS = 5000
#: Blocks that the sorted sequence is cut into, until they would hold more vectors than the limit.
BLOCKS, BLOCK_LIMIT = 16, 1 << 15
#: Interval size below which vectors are compared.
LEAF = 512


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _axes(sample: list, size: int) -> np.ndarray:
    """The leading principal directions of vectors of ``size`` numbers, or the first axes without a sample."""
    rows = [v for v in sample if len(v) == size]
    count = min(OUTLINE_DIMENSIONS, size)
    if len(rows) < 2:
        return np.eye(size)[:, :count]
    unit = _unit(np.array(rows))
    return np.linalg.eigh(np.cov(unit.T).reshape(size, size))[1][:, ::-1][:, :count]


def _components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node reachable from each of ``n`` nodes over the links ``a``-``b``."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, label[a], label[b])
        np.minimum.at(new, label[b], label[a])
        new = new[new]
        new = np.minimum(new, new[label])
        if (new == label).all():
            return label
        label = new


def _outlines(unit: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates on the leading directions and the length of the rest: their products never fall below a cosine."""
    at = unit @ axes
    rest = np.sqrt(np.maximum(1 - (at**2).sum(axis=1, keepdims=True), 0))
    return np.concatenate((at, rest), axis=1).astype(np.float32)


class _Join:
    """Links between two blocks of the sequence, or within one."""

    def __init__(self, left, right, axes, least: float):
        self.same = right is None
        self.left, self.right, self.least = left, left if self.same else right, least
        self.gap = np.sqrt(2 - 2 * least) + 1e-5
        self.outlines = [_outlines(self.left[0], axes)]
        self.outlines.append(self.outlines[0] if self.same else _outlines(self.right[0], axes))
        self.links = [np.zeros(len(self.left[0]), np.int64)]
        self.links.append(self.links[0] if self.same else np.zeros(len(self.right[0]), np.int64))
        self.pairs: list[tuple[np.ndarray, np.ndarray]] = []
        self.step(0, len(self.left[0]), 0, len(self.right[0]))

    def step(self, i: int, i_end: int, j: int, j_end: int) -> None:
        """Join two intervals, halving the longer one; intervals further apart than the bound are skipped."""
        if self.same and j < i or i == i_end or j == j_end:
            return
        a, b = self.outlines[0][i:i_end], self.outlines[1][j:j_end]
        if (np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)) > self.gap).any():
            return
        if max(i_end - i, j_end - j) > LEAF:
            if self.same and i == j:
                middle = (i + i_end) // 2
                for part in ((i, middle, i, middle), (i, middle, middle, i_end), (middle, i_end, middle, i_end)):
                    self.step(*part)
            elif i_end - i >= j_end - j:
                middle = (i + i_end) // 2
                self.step(i, middle, j, j_end)
                self.step(middle, i_end, j, j_end)
            else:
                middle = (j + j_end) // 2
                self.step(i, i_end, j, middle)
                self.step(i, i_end, middle, j_end)
            return
        maybe = a @ b.T >= self.least - 1e-5
        within = self.same and i == j
        if within:
            np.fill_diagonal(maybe, False)
        some, others = np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
        if not len(some):
            return
        some, others = some + i, others + j
        near = self.left[0][some] @ self.right[0][others].T >= self.least
        if within:
            near &= some[:, None] != others
        x, y = np.nonzero(near)
        if not len(x):
            return
        self.links[0][some] += near @ self.right[1][others]
        if not within:
            self.links[1][others] += self.left[1][some] @ near
        nodes = np.concatenate((some, others + (0 if self.same else len(self.left[0]))))
        root = _components(x, y + len(some), len(nodes))
        linked = np.flatnonzero(root != np.arange(len(root)))
        self.pairs.append((nodes[linked], nodes[root[linked]]))

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each linked vector's key, links found here, and the key of one vector of its group here."""
        keys, links = self.left[2], self.links[0]
        if not self.same:
            keys, links = np.concatenate((keys, self.right[2])), np.concatenate(self.links)
        if not self.pairs:
            return keys[:0], links[:0], keys[:0]
        root = _components(*map(np.concatenate, zip(*self.pairs)), len(keys))
        some = np.flatnonzero(links)
        return keys[some], links[some], keys[root[some]]


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _blocks(vectors: DataFrame, sample: list, kind: str, cell: float) -> DataFrame:
    """The vectors in epsilon grid order, one row per block of the sequence with its bounding box."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                if size not in axes:
                    axes[size] = _axes(sample, size)[:, :GRID_DIMENSIONS]
                cells = np.floor(_unit(_matrix(rows.column("vector"), size)) @ axes[size] / cell).astype(np.int32)
                ends = np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]
                yield rows.append_column("cells", pa.ListArray.from_arrays(pa.array(ends), pa.array(cells.ravel())))

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank").combine_chunks()
        size, first = rows["size"][0].as_py(), rows["first_cell"].to_numpy()
        content = _matrix(rows["vector"].combine_chunks(), size)
        at = _unit(content) @ _axes(sample, size)[:, :GRID_DIMENSIONS]
        return pa.Table.from_pylist([{
            "block": rows["block"][0].as_py(), "size": size, "low_cell": int(first.min()), "high_cell": int(first.max()),
            "low": at.min(0).tolist(), "high": at.max(0).tolist(), "vectors": content.tobytes(),
            "copies": rows["copies"].to_numpy().tobytes(), "keys": rows["key"].to_numpy().tobytes()}])

    placed = vectors.withColumn("size", F.size("vector")).mapInArrow(
        place, f"key long, vector array<{kind}>, copies long, size int, cells array<int>")
    order = ["size", "cells", "key"]
    sequence = stored(placed.repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("place", F.monotonically_increasing_id()))
    # the id holds the partition above 33 bits with the place in it, so one count per partition gives each row's rank
    part = F.shiftright("place", 33)
    counts = sequence.groupBy(part.alias("part")).count().orderBy("part").collect()
    ends = np.cumsum([0] + [r["count"] for r in counts]).tolist()
    block = min(BLOCK_LIMIT, max(LEAF, -(-ends[-1] // BLOCKS)))
    starts = vectors.sparkSession.createDataFrame([(r.part, at) for r, at in zip(counts, ends)], "part long, before long")
    ranked = (sequence.withColumn("part", part).join(F.broadcast(starts), "part")
              .withColumn("rank", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)))
    return (ranked.select("key", "vector", "copies", "size", F.get("cells", F.lit(0)).alias("first_cell"), "rank",
                          F.floor(F.col("rank") / block).alias("block"))
            .groupBy("block", "size").applyInArrow(
                pack, "block long, size long, low_cell long, high_cell long, low array<double>, high array<double>, "
                      "vectors binary, copies binary, keys binary"))


def similar_vectors(table: DataFrame, least: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every vector of ``(vec_id, embedding)``.

    Vectors with a cosine of at least ``least`` are linked, whatever their other
    columns.  Equal vectors are joined as one with a count.  Unit vectors are
    sorted by grid cells on their leading principal directions and cut into
    blocks; only blocks whose boxes are near enough meet, and each such pair
    is joined by halving intervals.  Within intervals that are near enough, more
    of these directions bound every cosine from above, and only vectors that may
    reach ``least`` are compared in full.  A task returns a count and one link
    per vector, never all pairs.

    Null, empty and zero vectors and those with null or non-finite numbers link
    with nothing; vectors of different lengths never link.  An empty table gives
    no rows, repeated rows are vectors of their own.
    """
    kind = table.schema["embedding"].dataType.elementType.simpleString()
    if kind not in ("float", "double"):
        kind = "double"
    rows = table.select("vec_id", F.col("embedding").cast(f"array<{kind}>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("key", F.when(usable, F.xxhash64("vector")))
    distinct = stored(rows.where("key is not null").groupBy("key").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")))
    vectors = distinct.select("key", "vector", "copies")
    sample = [r.vector for r in vectors.select("vector").limit(FIT_VECTORS).collect()]
    cell = float(np.sqrt(2 - 2 * least))
    blocks = stored(_blocks(vectors, sample, kind, cell))

    boxes = blocks.select("block", "size", "low_cell", "high_cell", "low", "high")
    reach = boxes.withColumn("cell", F.explode(F.sequence("low_cell", F.col("high_cell") + 1)))
    other = boxes.select(F.col("block").alias("other"), "size", F.col("low_cell").alias("cell"),
                         F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    apart = F.exists(F.arrays_zip("low", "high", "other_low", "other_high"),
                     lambda d: F.greatest(d["low"] - d["other_high"], d["other_low"] - d["high"]) > cell + 1e-9)
    meet = reach.join(other, ["size", "cell"]).where("block <= other").where(~apart).select("block", "other", "size")

    dtype = np.float32 if kind == "float" else np.float64

    def join(rows: pa.Table) -> pa.Table:
        size = rows["size"][0].as_py()
        sides = [(_unit(np.frombuffer(r["vectors"], dtype).reshape(-1, size)), np.frombuffer(r["copies"], np.int64),
                  np.frombuffer(r["keys"], np.int64)) for r in rows.sort_by("block").to_pylist()]
        found = _Join(sides[0], sides[1] if len(sides) > 1 else None, _axes(sample, size), least).rows()
        return pa.table(list(map(pa.array, found)), ["key", "links", "root"])

    sides = meet.select(F.col("block").alias("one"), "other", "size",
                        F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    links = stored(sides.join(blocks.select("block", "size", "vectors", "copies", "keys"), ["block", "size"])
                   .groupBy("one", "other", "size").applyInArrow(join, "key long, links long, root long"))
    groups = connected_components(links.select(F.col("key").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    named = (distinct.select("key", "copies", "first_id").join(counts, "key", "left")
             .join(groups.withColumnRenamed("node", "key"), "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = named.join(first, "component").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "key").join(known, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def similar_vectors_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Groups of all stored vectors that are linked by a cosine of 0.95 or more."""
    return similar_vectors(read(spark, data_root, "embeddings"), least=0.95)
