"""Prefix trie of conversations: what they share turn by turn, and what caching would save.

A node is a distinct sequence of first turns.  Distinct conversations are dealt out
in the order of their turns, so that a common beginning is spread over as many
tasks as its conversations fill.  Each task builds a z-fast trie of its part in
batches: compacted nodes are found in a hash table by the prefix at their two-fattest
depth, a binary search over depths finds where a conversation leaves the trie, and
there it is inserted.  Edges are then expanded to one node per turn.  Parts share only
nodes on the paths along their borders; each such node is counted by the first part
that has it, so all sums of the parts add up.

A conversation travels as the digests of its turns, never with its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingmart.session import checkpoint

#: Turns of distinct conversations that one task should hold.
TURNS_PER_TASK = 200_000
#: Characters of a turn's digest, of six bits each.
DIGEST = 24
#: Conversation ids written into one piece of text, as a range of ids.
IDS_PER_PIECE = 1 << 16


def turn_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, pos, turn, size)``: each turn's place from 1, digest of role and text, and code points.

    Turns follow ``turn`` (nulls first), ties by role and text.  A null role or text is empty.
    Rows without ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.octet_length(role).alias("role_bytes"), role.alias("role"), text.alias("text"))
    whole = F.sha2(F.concat(F.col("role_bytes").cast("string"), F.lit(":"), "role", "text"), 256)
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return rows.select("conv_id", place.cast("long").alias("pos"), F.length("text").cast("long").alias("size"),
                       F.substring(F.base64(F.unhex(whole)), 1, DIGEST).alias("turn"))


def _two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """A compacted node: the part of its conversation's path from the parent's depth to ``depth``."""

    __slots__ = ("path", "sizes", "top", "depth", "children", "ids", "first", "ends")

    def __init__(self, path, sizes, top, depth):
        self.path, self.sizes, self.top, self.depth = path, sizes, top, depth
        self.children, self.ids, self.first, self.ends = {}, 0, None, None


class ZFastTrie:
    """Trie of conversations, each a list ``path`` of its prefixes' digests, the root's first."""

    def __init__(self, root: bytes):
        self.root = Node([root], [0], -1, 0)
        self.handles = {root: self.root}

    def exit(self, path: list[bytes]) -> tuple[Node, int]:
        """The node on whose edge ``path`` leaves the trie, and the depth that both still share."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            fat = _two_fattest(low, high)
            found = self.handles.get(path[fat])
            if found is None:
                high = fat - 1
            elif found.depth < len(path) and found.path[found.depth] == path[found.depth]:
                node, low = found, found.depth
            else:
                return found, self._shared(found, path, fat)
        below = node.children.get(path[node.depth + 1]) if node.depth + 1 < len(path) else None
        return (below, self._shared(below, path, node.depth + 1)) if below else (node, node.depth)

    @staticmethod
    def _shared(node: Node, path: list[bytes], low: int) -> int:
        high = min(node.depth, len(path) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            if node.path[middle] == path[middle]:
                low = middle
            else:
                high = middle - 1
        return low

    def _hashed(self, node: Node) -> None:
        self.handles[node.path[_two_fattest(node.top, node.depth) if node.depth else 0]] = node

    def insert(self, path: list[bytes], sizes, ids: int, first: int, ends: str) -> None:
        """Add a conversation that ``ids`` rows have, the smallest of them ``first``."""
        node, depth = self.exit(path)
        if depth < node.depth:  # split the edge: the upper part becomes a node of its own
            upper = Node(node.path, node.sizes, node.top, depth)
            del self.handles[node.path[_two_fattest(node.top, node.depth)]]
            self.parent_of(node).children[node.path[node.top + 1]] = upper
            upper.children[node.path[depth + 1]] = node
            node.top = depth
            self._hashed(upper)
            self._hashed(node)
            node = upper
        if depth < len(path) - 1:
            leaf = Node(path, sizes, depth, len(path) - 1)
            node.children[path[depth + 1]] = leaf
            self._hashed(leaf)
            node = leaf
        node.ids, node.first, node.ends = ids, first, ends

    def parent_of(self, node: Node) -> Node:
        return self.exit(node.path[:node.top + 1])[0]


NODE_SCHEMA = ("node binary, depth bigint, parent binary, shared boolean, conv_id bigint, parent_conv_id bigint, "
               "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")


def _expanded(trie: ZFastTrie, counted: set[bytes], shared: set[bytes], extended: bytes | None) -> Iterator[tuple]:
    """One row per node below each edge, as in ``NODE_SCHEMA``.

    ``counted`` nodes were counted by an earlier part, ``shared`` ones are also in others.
    The node ``extended`` has its children in the next part.  ``node`` and ``parent`` are
    only given where they are shared: what is known of them is then known to all parts together.
    """
    order, stack = [], [trie.root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(node.children.values())
    done = {}
    for node in reversed(order):
        below = [done.pop(id(child)) for child in node.children.values()]
        n = node.ids + sum(b[0] for b in below)
        first = min([b[1] for b in below] + ([node.first] if node.ids else []))
        leaves = sum(b[2] for b in below) if below else int(node.path[node.depth] != extended)
        saved = sum(b[3] for b in below)
        children = sum(child.path[node.depth + 1] not in counted for child in node.children.values())
        for *_, edge in below:
            edge[-1][5] = first
            yield from edge
        edge = []
        for depth in range(node.depth, node.top, -1):
            key, parent = node.path[depth], node.path[depth - 1] if depth else None
            saved += node.sizes[depth] * (n - (key not in counted))
            edge.append([key if key in shared else None, depth, parent if parent in shared else None, key in shared, first, first if depth else None,
                         n, children, leaves, saved, node.ends if depth == node.depth else None])
            children = int(key not in counted)
        done[id(node)] = (n, first, leaves, saved, edge)
    yield from done[id(trie.root)][4]


def _part_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of one part: its conversations in order, with what its borders share (``before``, ``after``)."""
    columns = [field.split()[0] for field in NODE_SCHEMA.split(", ")]
    origin = sha256(b"").digest()
    trie = ZFastTrie(origin)
    first_path = path = None
    for batch in batches:
        for turns, sizes, ids, first, ends, before, after in zip(*(batch[c] for c in (
                "turns", "sizes", "n_ids", "conv_id", "ends", "before", "after"))):
            path = [origin]
            for turn in turns:
                path.append(sha256(path[-1] + turn.encode()).digest())
            first_path = first_path or path
            trie.insert(path, [0, *map(int, sizes)], int(ids), int(first), ends)
    if path is None:
        return
    counted = set(first_path[:before + 1])
    rows = _expanded(trie, counted, counted | set(path[:after + 1]), path[after] if after == len(path) - 1 else None)
    while chunk := list(islice(rows, 20_000)):
        yield pd.DataFrame(chunk, columns=columns)


def _hashed_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of all ids of a sequence, whose pieces come one after the other."""
    last, known = None, None
    for batch in batches:
        rows = []
        for seq, first, n, ids in zip(batch["seq"], batch["conv_id"], batch["n_ids"], batch["ids"]):
            if seq == last:
                known[1] += n
                known[2].update(b"," + ids.encode())
            else:
                if last is not None:
                    rows.append((known[0], known[1], known[2].hexdigest()))
                last, known = seq, [first, n, sha256(ids.encode())]
        yield pd.DataFrame(rows, columns=["conv_id", "n_ids", "ends"])
    if last is not None:
        yield pd.DataFrame([(known[0], known[1], known[2].hexdigest())], columns=["conv_id", "n_ids", "ends"])


def distinct_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each sequence of turns once, with its number of conversations, the smallest and a digest of all ids."""
    found = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("pos", "turn", "size"))).alias("all"))
    found = (conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(found, "conv_id", "left")
             .select("conv_id", *(F.coalesce(F.col(f"all.{field}"), F.array().cast(f"array<{kind}>")).alias(name)
                                  for name, field, kind in (("turns", "turn", "string"), ("sizes", "size", "bigint")))))
    found = checkpoint(found.withColumn("seq", F.sha2(F.array_join("turns", ""), 256)))
    in_order = F.sort_array(F.collect_list("conv_id"))
    pieces = found.groupBy("seq", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_ids"), F.array_join(in_order.cast("array<string>"), ",").alias("ids"))
    hashed = (pieces.repartition("seq").sortWithinPartitions("seq", "piece")
              .mapInPandas(_hashed_ids, "conv_id bigint, n_ids bigint, ends string"))
    return found.drop("seq").join(hashed, "conv_id")


def shared_turns(a: str, b: str) -> F.Column:
    """How many turns two different conversations have in common from the start."""
    equal = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.coalesce(F.array_position(equal, F.lit(False)) - 1, F.lit(-1)).cast("long")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of conversations, given their turns as :func:`turn_digests` has them.

    ``conversations`` may name more of them (``conv_id``), which have no turns and end at
    the root.  Without any conversation there are no nodes.  Returns per node
    ``conv_id``, its smallest conversation; ``depth`` in turns; ``parent_conv_id``;
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``: the code points below
    and in the node that need no second reading when shared beginnings are cached.
    ``ends_sha256`` is the digest of the ascending ids of the conversations that end there.
    """
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    distinct = checkpoint(distinct_conversations(turns, known))
    total = distinct.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    parts = max(turns.sparkSession.sparkContext.defaultParallelism, -(-total // TURNS_PER_TASK))
    laid = checkpoint(distinct.repartitionByRange(parts, "turns").sortWithinPartitions("turns")).withColumn("part", F.spark_partition_id())

    # one row per part; the next step only needs two numbers of each
    along = Window.orderBy("part")
    ends = laid.groupBy("part").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
    ends = ends.withColumns({"previous": F.lag("high").over(along), "next": F.lead("low").over(along)})
    borders = ends.select("part", shared_turns("previous", "low").alias("before"), shared_turns("high", "next").alias("after"))
    nodes = checkpoint(laid.join(F.broadcast(borders), "part").mapInPandas(_part_nodes, NODE_SCHEMA))

    merged = nodes.where("shared").groupBy("node", "depth", "parent").agg(
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("bigint").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends_sha256").alias("ends_sha256"))
    every = nodes.where("NOT shared").drop("shared").unionByName(merged)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    complete = every.where("parent IS NULL").unionByName(every.where("parent IS NOT NULL").drop("parent_conv_id").join(parents, "parent"))
    return complete.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                           F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
