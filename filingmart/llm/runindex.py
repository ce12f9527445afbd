"""Remove long strings that occur more than once, by run-length indexes over shards of shared strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from filingmart.llm.common import chunks, read
from filingmart.llm.passages import Windows, covered, keyed_texts, repeated_windows


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``text`` start, in order; compares twice as many symbols in each round."""
    order = np.argsort(text, kind="stable")
    rank = np.empty(len(text), np.int64)
    values, step = text[order], 1
    while True:
        rank[order] = np.cumsum(np.concatenate(([0], values[1:] != values[:-1])))
        if rank[order[-1]] == len(text) - 1:
            return order
        later = np.zeros(len(text), np.int64)
        later[:-step] = rank[step:] + 1
        keys = rank * (len(text) + 1) + later
        order = np.argsort(keys, kind="stable")
        values, step = keys[order], 2 * step


class RunLengthIndex:
    """Run-compressed Burrows-Wheeler transform of a text with the suffixes at the ends of its runs.

    Of all common prefixes of neighbouring suffixes only those at the start of a
    run are compared; within a run the prefix is one shorter for each step back to
    the last such place in the text, which is how repetitive texts stay small.
    """

    def __init__(self, text: np.ndarray):
        order = sorted_suffixes(text)
        before = text[order - 1]  # the transform
        heads = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        self.size, self.order = len(text), order
        self.runs, self.symbols = heads, before[heads]
        starts, others = order[heads], order[heads - 1]
        self.samples = np.argsort(starts, kind="stable")
        self.places = starts[self.samples]
        self.prefixes = self._common(text, starts, others)[self.samples]

    @staticmethod
    def _common(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` share, compared a block at a time."""
        shared, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
        padded, width = np.concatenate((text, np.full(64, -1, text.dtype))), 64
        offsets = np.arange(width)
        while len(open_):
            x, y = a[open_] + shared[open_], b[open_] + shared[open_]
            equal = padded[np.minimum(x, len(text))[:, None] + offsets] == padded[np.minimum(y, len(text))[:, None] + offsets]
            run = np.where(equal.all(axis=1), width, equal.argmin(axis=1))
            shared[open_] += run
            open_ = open_[run == width]
        return shared

    def matches(self) -> np.ndarray:
        """Stream the text: at each place, how long a string it shares with the suffix sorted before it."""
        places = np.arange(self.size)
        last = np.searchsorted(self.places, places, "right") - 1
        return np.maximum(self.prefixes[last] - (places - self.places[last]), 0)


def run_index(size: int):
    def index(segments: list[tuple[np.ndarray, int, int]]) -> list[tuple[np.ndarray, np.ndarray]]:
        # every segment ends in a symbol of its own, so no string reaches into the next one
        text = np.concatenate([np.append(symbols.astype(np.int64) + len(segments), k) for k, (symbols, *_) in enumerate(segments)])
        lengths = np.array([len(symbols) for symbols, *_ in segments])
        firsts = np.concatenate(([0], np.cumsum(lengths + 1)))
        built = RunLengthIndex(text)
        shared = built.matches()[built.order]
        group = np.cumsum(shared < size)  # of suffixes that begin with the same string
        weight = np.zeros(len(text), np.int64)
        for first, length, (_, _, copies) in zip(firsts, lengths, segments):
            weight[first:first + length - size + 1] = copies
        total = np.bincount(group, weight[built.order]).astype(np.int64)
        found = np.empty(len(text), np.int64)
        found[built.order] = total[group]
        return [(np.zeros(length - size + 1, np.int64), found[first:first + length - size + 1])
                for first, length in zip(firsts.tolist(), lengths.tolist())]

    return index


def remove_repeated_strings(docs: DataFrame, size: int = 400) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: documents without strings that occur elsewhere.

    A byte of the UTF-8 text goes when a string of ``size`` bytes around it also
    starts anywhere else in the corpus, the same document included.  All places of
    a repeated string go, judged on the input.  ``n_spans`` counts maximal removed
    runs; ``kept`` has the remaining bytes, which may cut a character.

    A null text is empty.  Repeated rows are each other's copies.  An empty table
    gives no rows.
    """
    texts = keyed_texts(docs)
    spans = repeated_windows(texts, Windows(size, max(1, size // 4), words=False), run_index(size), across=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in chunks(batch):
                out = []
                for k, own in enumerate(rows.column("spans").to_pylist()):
                    text = data[bounds[k]:bounds[k + 1]]
                    gone = covered(own, len(text))
                    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    out.append((len(text), int(gone.sum()), runs, text[~gone].tobytes()))
                kinds = [pa.int64()] * 3 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *(pa.array(c, kind) for c, kind in zip(zip(*out), kinds))],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, ["id", "copy"], "left").select("doc_id", "text", "spans").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_strings_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Bytes of each document, how many lie in repeated strings of 400 bytes, and a digest of the rest."""
    from pyspark.sql import functions as F

    found = remove_repeated_strings(read(spark, data_root, "documents"), size=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
