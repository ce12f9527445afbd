"""Remove passages that an earlier document has, by suffix automata over shards of shared passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from filingmart.llm.common import chunks, read, word_bounds
from filingmart.llm.passages import Windows, covered, keyed_texts, repeated_windows


class SuffixAutomaton:
    """All word sequences of the passages added to it, each with the smallest id of a passage that has it."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.least = [-1], [0], [1 << 63]

    def _state(self, moves: dict[int, int], link: int, length: int, least: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.least.append(least)
        return len(self.next) - 1

    def _split(self, source: int, symbol: int, target: int) -> int:
        """Give the sequences of ``target`` that end the shorter way a state of their own."""
        clone = self._state(dict(self.next[target]), self.link[target], self.length[source] + 1, 1 << 63)
        self.link[target] = clone
        while source >= 0 and self.next[source].get(symbol) == target:
            self.next[source][symbol] = clone
            source = self.link[source]
        return clone

    def add(self, symbols: list[int], one: int) -> None:
        last = 0
        for symbol in symbols:
            known = self.next[last].get(symbol)
            if known is not None:
                exact = self.length[known] == self.length[last] + 1
                last = known if exact else self._split(last, symbol, known)
            else:
                state, source = self._state({}, 0, self.length[last] + 1, one), last
                while source >= 0 and symbol not in self.next[source]:
                    self.next[source][symbol] = state
                    source = self.link[source]
                if source >= 0:
                    target = self.next[source][symbol]
                    exact = self.length[target] == self.length[source] + 1
                    self.link[state] = target if exact else self._split(source, symbol, target)
                last = state
            self.least[last] = min(self.least[last], one)

    def close(self) -> None:
        """Pass the smallest ids on to all shorter endings."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            link = self.link[state]
            self.least[link] = min(self.least[link], self.least[state])

    def matches(self, symbols: list[int], size: int) -> list[int]:
        """Stream a passage: for each window of ``size`` symbols the smallest id that has it (2**63: none).

        Keeps the longest ending of what was read that the automaton has; a
        window is found when that match reaches its size.
        """
        state, length, out = 0, 0, []
        for place, symbol in enumerate(symbols):
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
            while self.length[self.link[state]] >= size:
                state = self.link[state]
                length = self.length[state]
            if place + 1 >= size:
                out.append(self.least[state] if length >= size else 1 << 63)
        return out


def automaton_index(size: int):
    def index(segments: list[tuple[np.ndarray, int, int]]) -> list[tuple[np.ndarray, np.ndarray]]:
        automaton, passages = SuffixAutomaton(), [symbols.tolist() for symbols, *_ in segments]
        for symbols, (_, one, _) in zip(passages, segments):
            automaton.add(symbols, one)
        automaton.close()
        found = [np.array(automaton.matches(symbols, size), np.int64) for symbols in passages]
        return [(least, np.ones(len(least), np.int64)) for least in found]

    return index


def remove_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)``: documents without passages that an earlier one has.

    A word goes when a run of ``size`` words around it also starts in a document
    with a smaller ``doc_id``.  Runs are judged on the input, not on what is left.
    Kept words are joined by single spaces.

    Null and blank texts have no words.  Repeated rows have the same id, so neither
    is earlier; rows without ``doc_id`` come before all others.  An empty table
    gives no rows.
    """
    texts = keyed_texts(docs)
    spans = repeated_windows(texts, Windows(size, max(1, size // 3), words=True), automaton_index(size), across=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in chunks(batch):
                starts, _, ends = word_bounds(data, bounds)
                counts, removed, kept = np.diff(ends), [], []
                for k, (text, own) in enumerate(zip(rows.column("text").cast(pa.binary()).to_pylist(), rows.column("spans").to_pylist())):
                    words = text.split()
                    gone = covered(own, len(words))
                    removed.append(int(gone.sum()))
                    kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(counts.astype(np.int64)), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, ["id", "copy"], "left").select("doc_id", "text", "spans").mapInArrow(
        run, f"doc_id {kind}, n_words long, n_removed long, kept_text string")


def repeated_passages_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Words of each document, how many lie in passages of 50 words that repeat, and a digest of the rest."""
    from pyspark.sql import functions as F

    found = remove_repeated_passages(read(spark, data_root, "documents"), size=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
