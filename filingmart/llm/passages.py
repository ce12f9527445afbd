"""Find equal windows of texts across a corpus, for any index that compares passages.

A window is a run of ``size`` symbols (words or bytes) of one text.  The corpus
is its own reference, too large to hold in one index, so windows are first sorted
into groups that can hold equal ones: the key of a window is the smallest hash
among its sequences of ``gram`` symbols, its anchor.  Equal windows have equal
anchors.  Neighbouring windows mostly share one, so a text becomes few segments,
each with all windows of one anchor.

Anchors of a single segment are done with.  Equal segments count as one.  The
different segments of an anchor go to a shard, where an index tells which of
their windows are equal.  An anchor with very many segments is split further: its
windows are compared by their own hash, which takes a few rows for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmart.llm.common import RangeHash, chunks, mixed, stored, word_bounds

#: Different segments of one anchor above which its windows are compared by hash.
CROWDED = 500
#: Symbols that one index holds at most, besides the last anchor's.
SHARD_SYMBOLS = 300_000


@dataclass(frozen=True)
class Windows:
    """What a window is: ``size`` words or bytes, and the symbols in each sequence that may be its anchor."""

    size: int
    gram: int
    words: bool

    def symbols(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all texts as numbers, and each text's bounds in them."""
        if not self.words:
            return data.astype(np.uint64) + np.uint64(1), bounds
        starts, ends, texts = word_bounds(data, bounds)
        return RangeHash(data.astype(np.uint64) + np.uint64(1))(starts, ends), texts

    def segments(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(text, first, windows, anchor, hash)`` of all segments: runs of windows with the same anchor."""
        none = (np.zeros(0, np.int64),) * 5
        width = self.size - self.gram + 1
        count = len(symbols) - self.size + 1
        if count <= 0:
            return none
        hashes = RangeHash(symbols)
        places = np.arange(len(symbols) - self.gram + 1)
        grams = hashes(places, places + self.gram)
        bits = np.uint64(len(grams).bit_length())
        keys = grams >> bits << bits | places.astype(np.uint64)  # of equal grams the first counts
        padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
        padded[:len(keys)] = keys
        blocks = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:count]
        behind = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1:width - 1 + count]
        anchor = (np.minimum(ahead, behind) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        text = np.searchsorted(bounds, np.arange(count), "right") - 1
        inside = np.arange(count) + self.size <= bounds[text + 1]
        new = inside & np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
        first = np.flatnonzero(new)
        if not len(first):
            return none
        run = np.add.reduceat(inside.astype(np.int64), first)
        return text[first], first, run, grams[anchor[first]].view(np.int64), hashes(first, first + run + self.size - 1).view(np.int64)


def find_segments(docs: DataFrame, windows: Windows) -> DataFrame:
    """``(id, copy, first, windows, anchor, segment)`` for every segment of ``(id, copy, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in chunks(batch):
                symbols, bounds = windows.symbols(data, bounds)
                text, first, count, anchor, segment = windows.segments(symbols, bounds)
                text = text.astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(text)), rows.column("copy").take(pa.array(text)),
                     *map(pa.array, (first - bounds[text], count, anchor, segment))],
                    ["id", "copy", "first", "windows", "anchor", "segment"])

    return docs.select("id", "copy", "text").mapInArrow(
        run, "id long, copy long, first long, windows long, anchor long, segment long")


def _cut(wanted: DataFrame, docs: DataFrame, windows: Windows) -> DataFrame:
    """The symbols of the wanted segments; those of crowded anchors as one row per window, with its hash as key."""
    per_text = wanted.groupBy("id", "copy").agg(F.collect_list(
        F.struct("first", "windows", "anchor", "segment", "copies", "crowded")).alias("cuts"))
    found = docs.dropDuplicates(["id", "copy"]).join(per_text, ["id", "copy"]).select("id", "text", "cuts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in chunks(batch):
                symbols, bounds = windows.symbols(data, bounds)
                ids, out = rows.column("id").to_pylist(), []
                for k, cuts in enumerate(rows.column("cuts").to_pylist()):
                    own = symbols[bounds[k]:bounds[k + 1]]
                    hashes = RangeHash(own) if any(c["crowded"] for c in cuts) else None
                    for c in cuts:
                        first, count, base = c["first"], c["windows"], (c["anchor"], c["segment"], ids[k], c["copies"])
                        if c["crowded"]:
                            starts = np.arange(first, first + count)
                            keys = mixed(hashes(starts, starts + windows.size) ^ np.uint64(1)).view(np.int64).tolist()
                            out += [(key, *base, at, None) for at, key in enumerate(keys)]
                        else:
                            part = own[first:first + count + windows.size - 1]
                            part = part if windows.words else (part - np.uint64(1)).astype(np.uint8)
                            out.append((c["anchor"], *base, None, part.tobytes()))
                if out:
                    kinds = [pa.int64()] * 6 + [pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*out), kinds)],
                                                     ["key", "anchor", "segment", "id", "copies", "at", "symbols"])

    return found.mapInArrow(run, "key long, anchor long, segment long, id long, copies long, at long, symbols binary")


#: Takes a shard's segments as (symbols, id, copies); gives for each the smallest id of a text with
#: each window, and how often the window occurs.
Index = Callable[[list[tuple[np.ndarray, int, int]]], list[tuple[np.ndarray, np.ndarray]]]


def _runs(least: np.ndarray, copies: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Maximal runs of windows with the same finding: first, end, smallest id, whether it occurs twice."""
    twice = np.minimum(copies, 2)
    edges = np.flatnonzero(np.concatenate(([True], (np.diff(least) != 0) | (np.diff(twice) != 0), [True])))
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield start, end, int(least[start]), int(twice[start])


def _compare(cuts: DataFrame, windows: Windows, index: Index) -> DataFrame:
    """Index the segments, shard by shard, and look up every window of each."""
    dtype = np.uint64 if windows.words else np.uint8

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total, last = [], 0, None

        def results() -> pa.RecordBatch:
            found = index([(symbols, one, copies) for _, _, symbols, one, copies in held])
            rows = [(a, s, *r) for (a, s, *_), one in zip(held, found) for r in _runs(*one)]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                              ["anchor", "segment", "start", "end", "least", "copies"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "segment", "symbols", "id", "copies"))):
                if total > SHARD_SYMBOLS and row[0] != last:
                    yield results()
                    held, total = [], 0
                last, symbols = row[0], np.frombuffer(row[2], dtype)
                held.append((row[0], row[1], symbols, *row[3:]))
                total += len(symbols)
        if held:
            yield results()

    return (cuts.select("anchor", "segment", "symbols", "id", "copies").repartition("anchor")
            .sortWithinPartitions("anchor", "id", "segment")
            .mapInArrow(run, "anchor long, segment long, start long, end long, least long, copies long"))


def repeated_windows(docs: DataFrame, windows: Windows, index: Index, across: bool) -> DataFrame:
    """``(id, copy, spans)``: where texts of ``(id, copy, text)`` have windows that occur elsewhere.

    With ``across``, elsewhere is a text with a smaller ``id``; otherwise it is any
    other place, also in the same text.  A span is the first and the end symbol of
    windows next to each other.  ``copy`` tells rows with the same id apart.
    """
    segments = stored(find_segments(docs, windows))
    anchors = segments.groupBy("anchor").agg(
        F.count("*").alias("places"), F.min("id").alias("least"), F.max("id").alias("most"))
    shared = anchors.where("least < most" if across else "places > 1").select("anchor")
    occurrences = stored(segments.join(shared, "anchor"))

    different = stored(occurrences.groupBy("anchor", "segment").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "copy", "first", "windows")).alias("at")))
    sizes = different.groupBy("anchor").agg(F.count("*").alias("segments"))
    wanted = different.join(sizes, "anchor").where("segments > 1").select(
        "anchor", "segment", "copies", "at.*", (F.col("segments") > CROWDED).alias("crowded"))
    cuts = stored(_cut(wanted, docs, windows))
    compared = _compare(cuts.where("at is null"), windows, index)

    crowd = cuts.where("at is not null").select("key", "anchor", "segment", "id", "copies", "at")
    equal = crowd.groupBy("key").agg(F.min("id").alias("least"), F.sum("copies").alias("n"))
    crowded = crowd.select("key", "anchor", "segment", "at").join(equal, "key").select(
        "anchor", "segment", F.col("at").alias("start"), (F.col("at") + 1).alias("end"), "least", F.col("n").alias("copies"))
    alone = different.join(sizes.where("segments = 1"), "anchor").select(
        "anchor", "segment", F.lit(0).cast("long").alias("start"), F.col("at.windows").alias("end"),
        F.col("at.id").alias("least"), "copies")

    found = compared.union(crowded).union(alone)
    found = found if across else found.where("copies > 1")
    # one row per segment, so that each place of a segment stays one row in the join
    found = found.groupBy("anchor", "segment").agg(F.collect_list(F.struct("start", "end", "least")).alias("runs"))
    own = F.filter("runs", lambda r: r["least"] < F.col("id")) if across else F.col("runs")
    spans = occurrences.join(found, ["anchor", "segment"]).select("id", "copy", F.transform(own, lambda r: F.struct(
        (F.col("first") + r["start"]).alias("start"), (F.col("first") + r["end"] + windows.size - 1).alias("end"))).alias("spans"))
    return spans.where(F.size("spans") > 0).groupBy("id", "copy").agg(F.flatten(F.collect_set("spans")).alias("spans"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``(id, copy, doc_id, text)``: rows without ``doc_id`` come first, and a hash tells rows with equal ids apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
                       F.xxhash64("text").alias("copy"), "doc_id", text.alias("text"))


def covered(spans: list[dict] | None, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in any of the spans."""
    change = np.zeros(size + 1, np.int64)
    if spans:
        np.add.at(change, [s["start"] for s in spans], 1)
        np.add.at(change, [s["end"] for s in spans], -1)
    return np.cumsum(change)[:size] > 0
