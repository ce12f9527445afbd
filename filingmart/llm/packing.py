"""Pack tokenized documents into sequences of bounded length by best fit."""

from __future__ import annotations

import os
import sys
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingmart.llm.common import chunks, read, stored, word_bounds

#: Distinct words whose ids an executor process remembers between texts.
REMEMBERED_WORDS = 600_000


class WordTokenizer:
    """Token ids of texts for a tokenizer whose tokens never span white space.

    Such a tokenizer gives each word the same ids wherever it stands, so a word
    is encoded once and its ids are copied to every place that has it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        self.mark = self._ids("\x01")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word; words are encoded together, with a control character between them."""
        if len(self.mark) != 1 or any("\x01" in w for w in words):
            return [self._ids(w).tobytes() for w in words]
        ids = self._ids(" \x01 ".join(words))
        edges = (4 * np.flatnonzero(ids == self.mark[0])).tolist()
        raw = ids.tobytes()
        return [raw[start:end] for start, end in zip([0, *(e + 4 for e in edges)], [*edges, len(raw)])]

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in ``data``, one after another, and each text's bounds in them."""
        starts, _, texts = word_bounds(data, bounds)
        # each word with the space after it, which has no ids, so that the words are the data as it lies
        offsets = np.append(starts, len(data)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        new = [w for w in distinct if w not in self.known]
        for at in range(0, len(new), 1000):
            some = new[at:at + 1000]
            self.known.update(zip(some, self._encode([w.decode(errors="replace") for w in some])))
        ids = [self.known[w] for w in distinct]
        places = words.indices.to_numpy()
        sizes = np.array([len(x) // 4 for x in ids], np.int64)[places] if len(places) else np.zeros(0, np.int64)
        ends = np.concatenate(([0], np.cumsum(sizes)))
        return np.frombuffer(b"".join([ids[p] for p in places.tolist()]), "<u4"), ends[texts]


def worker_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process, with the words it remembers from earlier tasks.

    Functions are shipped anew with every task, so it is kept beside the loaded modules.
    """
    kept = sys.modules.setdefault("filingmart_worker_state", ModuleType("filingmart_worker_state")).__dict__
    if path not in kept:
        kept[path] = WordTokenizer(path)
    return kept[path]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, part, rank)``: documents cut at ``capacity`` ids.

    ``end_id`` follows the ids of every document.  ``rank`` counts the pieces of
    equal length within a task, whose number is ``part``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, seen, part = worker_tokenizer(tokenizer), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            for rows, data, bounds in chunks(batch):
                ids, ends = encode(data, bounds)
                out = []
                for k in range(len(rows)):
                    own = np.append(ids[ends[k]:ends[k + 1]], np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        cut = own[start:start + capacity]
                        out.append((k, piece, start, len(cut), zlib.crc32(cut.tobytes()), part, seen[len(cut)]))
                        seen[len(cut)] += 1
                columns = [pa.array(c, pa.int64()) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(columns[0]), *columns[1:]],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, piece long, start long, length long, ids_crc32 long, part long, rank long")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into as few sequences as best fit finds.

    Equal pieces are interchangeable, and so are sequences with equal gaps, so a
    round places all pieces of one length, the longest first: a sweep goes from
    the smallest gap that fits upwards, piece number r takes gap number r, gaps
    are updated, and the next round follows.  What finds no gap opens sequences.

    Returns ``(length, first_rank, end_rank, per_sequence, first_sequence, offset)``:
    pieces of a range of ranks fill consecutive sequences from ``offset`` on,
    ``per_sequence`` of them in each.  Its size depends on how many lengths
    there are, which ``capacity`` bounds, not on how many pieces.
    """
    placed, gaps, opened = [], [], 0  # gaps: (room, first sequence, sequences), sorted
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length,))
            if at == len(gaps):
                each = capacity // length
                full, rest = divmod(left, each)
                for sequences, n in ((full, each), (int(rest > 0), rest)):
                    if sequences:
                        placed.append((length, rank, rank + sequences * n, n, opened, 0))
                        if capacity > n * length:
                            insort(gaps, (capacity - n * length, opened, sequences))
                        rank, opened = rank + sequences * n, opened + sequences
                break
            room, first, sequences = gaps.pop(at)
            each = room // length
            used, n = (min(left // each, sequences), each) if left >= each else (1, left)
            placed.append((length, rank, rank + used * n, n, first, capacity - room))
            rank, left = rank + used * n, left - used * n
            if room > n * length:
                insort(gaps, (room - n * length, first, used))
            if sequences > used:
                insort(gaps, (room, first + used, sequences - used))
    return placed


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every piece of every document with its place: ``sequence_id`` and ``offset``.

    Only documents with more than ``capacity`` ids are cut.  Pieces are ranked
    within their length by counts per task, then find their place in the plan of
    ``best_fit``, which is made from the counts of pieces per length alone.

    A null or empty text is the end id alone.  Repeated rows are packed each; an
    empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id))
    tasks = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = tasks.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r.length: r.n for r in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(best_fit(counts, capacity)), np.int64).reshape(-1, 6)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = int(plan[:, 2].max()) + 1 if len(plan) else 1
        firsts = plan[:, 0] * span + plan[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            own = plan[np.searchsorted(firsts, length * span + rank, "right") - 1]
            sequence, within = np.divmod(rank - own[:, 1], own[:, 3])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(own[:, 4] + sequence), pa.array(own[:, 5] + within * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = pieces.join(before, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {kind}, piece long, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long").withColumn("piece", F.col("piece").cast("int"))


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents_job(spark: SparkSession, data_root: str) -> DataFrame:
    """All documents as pieces in sequences of at most 4,096 tokens."""
    return pack(read(spark, data_root, "documents"), default_tokenizer(), capacity=4096, end_id=1)
