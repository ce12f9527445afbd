"""Manifest of a data set as a Merkle tree: prove that rows still are what was recorded.

Every row is a leaf, the SHA-256 digest of its values.  The leaves of a source,
in the order of their ids, are hashed in runs of three, the results again, and so
on up to one digest per source (``subroot``); the sources' digests are hashed
the same way up to one ``root``.  A row as received is sound when its digest,
hashed upwards with the recorded siblings, gives the recorded root.

The tree is worked on in superblocks of 729 neighbours.  On the way up each
superblock becomes one digest.  On the way down a superblock's nodes are cogrouped
with the nodes outside it that its proofs need; one step then finishes the
superblock's own levels, joins both parts of every proof and folds it.  No task
holds more than a superblock, however large a source is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingmart.session import checkpoint

#: Nodes hashed into one.
RUN = 3
#: Levels of the tree inside a superblock, and the nodes at its foot.
LEVELS = 6
WIDTH = RUN ** LEVELS


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(values: dict[str, Column]) -> Column:
    """Digest of a row: for each value its length in bytes and its text, ``-`` for a null."""
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
             for text in (value.cast("string") for value in values.values())]
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``pos``, each row's place in its tree from 0, without bringing a tree into one task.

    Rows are dealt out by ranges of ``tree`` and ``order``; a row's place is its place in
    the partition plus the rows of its tree in earlier partitions.
    """
    laid = checkpoint(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order))
    laid = laid.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33))
    earlier = Window.partitionBy(tree).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = (laid.groupBy("_part", tree).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
             .select("_part", tree, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")))
    return laid.join(spans, ["_part", tree]).withColumn("pos", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def local_levels(nodes: list[str], block: int) -> Iterator[list[str]]:
    """The levels of a superblock from its foot up, the last with its one digest.

    Only the first superblock of a tree may be the whole tree, which ends with its one
    remaining node.  In every other one a single node is still hashed at each level.
    """
    yield nodes
    whole = block == 0 and len(nodes) < WIDTH
    for _ in range(LEVELS):
        if whole and len(nodes) == 1:
            return
        nodes = [digest("".join(nodes[i:i + RUN])) for i in range(0, len(nodes), RUN)]
        yield nodes


def _reduced(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("pos")
    block = int(group["pos"].iat[0]) // WIDTH
    *_, top = local_levels(group["digest"].tolist(), block)
    return pd.DataFrame({"tree": [group["tree"].iat[0]], "pos": [block], "digest": top})


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes at the foot of each layer of superblocks, and the digest of every tree."""
    last = nodes.agg(F.max("pos")).first()[0] or 0
    layers = []
    while True:
        layers.append(nodes)
        small = nodes.select("tree", "pos", "digest")
        nodes = checkpoint(small.groupBy("tree", F.floor(F.col("pos") / WIDTH).alias("block"))
                           .applyInPandas(_reduced, "tree string, pos bigint, digest string"))
        last //= WIDTH
        if last == 0:
            return layers, nodes


def _proofs(inner: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Each node with its siblings on the way to the root: ``left:right`` for each level, with ``/`` after it."""
    inner = inner.sort_values("pos").reset_index(drop=True)
    levels = list(local_levels(inner["digest"].tolist(), int(inner["pos"].iat[0]) // WIDTH))
    above = [""] * len(levels[-1])
    for level in reversed(levels[:-1]):
        above = ["".join(level[i - i % RUN:i]) + ":" + "".join(level[i + 1:i - i % RUN + RUN]) + "/" + above[i // RUN]
                 for i in range(len(level))]
    return inner.assign(path=[path + outer["path"].iat[0] for path in above], subroot=outer["subroot"].iat[0],
                        root=outer["root"].iat[0])


def fold(leaf: str, path: str) -> str:
    """The root that a leaf gives with the siblings of a proof."""
    for level in path.split("/")[:-1]:
        left, right = level.split(":")
        leaf = digest(left + leaf + right)
    return leaf


def _folded(inner: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    rows = _proofs(inner, outer)
    folded = [fold(leaf, path) for leaf, path in zip(rows["received"], rows["path"])]
    return rows.assign(proof_sha256=[digest(path.replace(":", "").replace("/", "")) for path in rows["path"]],
                       folded_root=folded, verified=rows["root"] == folded).drop(columns=["tree", "pos", "received", "path"])


def _met(nodes: DataFrame, outer: DataFrame, function, schema: str) -> DataFrame:
    """Cogroup superblocks with what lies outside them; without outer nodes there are none inside."""
    superblock = F.floor(F.col("pos") / WIDTH).alias("block")
    return (nodes.groupBy("tree", superblock)
            .cogroup(outer.groupBy("tree", F.col("pos").alias("block"))).applyInPandas(function, schema))


def manifest(rows: DataFrame, columns: list[str], key: str, source: str, received: dict[str, str] | None = None) -> DataFrame:
    """Record all rows in a Merkle tree and check each row as received against it.

    ``columns`` go into a row's digest in their order.  ``received`` names, for some of
    them, another column of ``rows`` that holds the value as it arrived; the others
    arrived unchanged.  Leaves of a ``source`` ascend by ``key`` (nulls first), rows with
    the same key by their digest; sources ascend by their bytes, with rows without a
    source first, as a source of their own.  Nulls have their own mark in a digest, so
    a null and an empty text differ.  No rows give no rows; other columns are ignored.

    Returns per row ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of the
    siblings on the way to the root), ``folded_root`` and ``verified``.
    """
    column = lambda name: F.col("`" + name.replace("`", "``") + "`")
    recorded = {name: column(name) for name in columns}
    arrived = recorded | {name: column(other) for name, other in (received or {}).items()}
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), column(source).cast("string")), F.lit("")).alias("tree"), column(key).alias("key"),
        row_digest(recorded).alias("digest"), row_digest(arrived).alias("received"))
    layers, subroots = _levels(numbered(leaves, "tree", ["key", "digest"]))
    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    source_layers, root = _levels(numbered(sources, "tree", ["source"]))

    found = "tree string, pos bigint, path string, subroot string, root string"
    outer = root.select("tree", "pos", F.lit("").alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for layer in reversed(source_layers[1:]):
        outer = _met(layer, outer, _proofs, f"{found}, digest string")
    outer = (_met(source_layers[0], outer, _proofs, f"{found}, digest string, source string")
             .select(F.col("source").alias("tree"), F.lit(0).cast("bigint").alias("pos"), "path", F.col("digest").alias("subroot"), "root"))
    for layer in reversed(layers[1:]):
        outer = _met(layer, outer, _proofs, f"{found}, digest string")
    kind = rows.schema[key].dataType.simpleString()
    return _met(layers[0], outer, _folded, f"key {kind}, digest string, subroot string, root string, proof_sha256 string, "
                "folded_root string, verified boolean").withColumnsRenamed({"key": key, "digest": "leaf"})
