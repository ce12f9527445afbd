"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmart.llm.common import read, stored
from filingmart.llm.components import connected_components

#: Posting lists with more fingerprints are not paired; their members meet at one-bit neighbours.
LONG_LIST = 64

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _fingerprint(text: bytes, shingle: int) -> int:
    from xxhash import xxh64_intdigest as digest

    words = text.translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        hashes = [digest(line, 42)]
    else:
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.concatenate(([0], ends[:-shingle])).tolist()
        hashes = [digest(line[s:e], 42) for s, e in zip(starts, (ends[shingle - 1:] - 1).tolist())]
    values, ones = np.array(hashes, ">u8"), np.zeros(64, np.int64)
    for at in range(0, len(values), 1 << 16):  # bits of the values, most significant first
        bits = np.unpackbits(values[at:at + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(values)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fp)``: each text's fingerprint as a 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            fps = [_fingerprint(t.as_py() or b"", shingle) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {ids}, fp long")


def _byte(column: str, i: int):
    return F.shiftrightunsigned(column, 8 * i).bitwiseAND(255)


def fingerprint_links(fps: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints within ``max_distance`` (0 to 2) bits.

    Fingerprints so close share at least ``8 - max_distance`` bytes at the same
    positions.  The inverted index therefore has a posting list for the values
    of every choice of byte positions that one such pair must agree on.  Pairs
    that meet in a list are kept when the count of their shared positional bytes
    reaches the minimum, then verified bit by bit.  Members of a long list are
    not paired: those within two bits share a fingerprint at most one bit from
    each, so linking all members around it to the smallest gives the same
    components with a few rows per member.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    if max_distance == 0:
        return fps.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    masks = [sum(0xFFFF << (16 * i) for i in kept) for kept in combinations(range(4), 4 - max_distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = fps.select("fp", F.explode(F.array(*(
        F.struct(F.lit(i).alias("kind"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes"))
        for i, m in enumerate(signed)))).alias("list")).select("fp", "list.*")
    sizes = lists.groupBy("kind", "bytes").agg(F.count("*").alias("members")).where("members > 1")
    met = stored(lists.join(sizes, ["kind", "bytes"]))
    short = met.where(F.col("members") <= LONG_LIST)
    shared = sum((_byte("a", i) == _byte("b", i)).cast("int") for i in range(8))
    pairs = (short.select("kind", "bytes", F.col("fp").alias("a"))
             .join(short.select("kind", "bytes", F.col("fp").alias("b")), ["kind", "bytes"])
             .where("a < b").where(shared >= 8 - max_distance)
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance).select("a", "b"))
    crowded = met.where(F.col("members") > LONG_LIST).select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)))
    around = crowded.select("fp", F.explode(flips).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("centre"))
    if max_distance == 1:
        near = around.join(crowded.select(F.col("fp").alias("centre")), "centre").select(
            F.col("fp").alias("a"), F.col("centre").alias("b")).where("a <> b")
    else:
        least = around.groupBy("centre").agg(F.min("fp").alias("b"), F.max("fp").alias("most")).where("b <> most")
        near = around.join(least, "centre").where("fp <> b").select(F.col("fp").alias("a"), "b")
    return pairs.union(near)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    A fingerprint bit is set when more than half of the hashes of the text's
    word shingles set it.  Equal fingerprints and those within ``max_distance``
    bits are linked; ``component_id`` is the smallest ``doc_id`` reachable.
    Null and blank texts have fingerprint zero and are linked like any other.
    Repeated rows stay repeated; a null ``doc_id`` never names a component
    unless the component has no other.  An empty table gives no rows.
    """
    found = stored(fingerprints(docs, shingle))
    distinct = stored(found.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(distinct.select("fp"), max_distance))
    named = distinct.join(groups.select(F.col("node").alias("fp"), "component"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.join(first, "component").select("fp", "component_id")
    return found.join(ids, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(read(spark, data_root, "documents"), shingle=3, max_distance=2)
