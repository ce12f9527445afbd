"""Helpers shared by the corpus operators: tables, temporary tables, packed text."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmart.session import delete_own, ensure_checkpoint_dir

#: The white space that separates words: space and the control characters tab to carriage return.
WORD_SPACE = r"[\x20\x09-\x0D]+"

#: Text bytes that one step of an executor's numpy work takes at a time (longer texts go alone).
CHUNK_BYTES = 1 << 20


def read(spark: SparkSession, data_root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_root}/{table}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()``, but as compressed columns, of which
    later steps read only those they need.  The folder goes when Python exits.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    atexit.register(_drop, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _drop(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is not None:
        delete_own(spark, path)


def chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with the UTF-8 bytes of their texts and each text's bounds (nulls: empty)."""
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, "right")) - 1)
        yield batch.slice(first, last - first), data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end in ``data``, and the bounds of each text in that list of words."""
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    starts = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-1]))
    ends = np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHash:
    """64-bit hashes of any ranges of a sequence of 64-bit values, from one pass over it."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        self.inverse = self._powers(pow(self.BASE, -1, 1 << 64), n)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values * self._powers(self.BASE, n)[:-1], out=self.sums[1:])

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    def __call__(self, starts, ends) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions may use many times, each computed once per row.

    The optimizer does not move filters or expressions through columns that a
    generator gives, so an array made here is not made again for every element of
    a later lambda.
    """
    made = {f"_{name}": column for name, column in columns.items()}
    fields = F.struct(*(F.col(f"_{name}").alias(name) for name in columns))
    others = [c for c in df.columns if c not in columns]
    return df.withColumns(made).select(*others, F.inline(F.array(fields)))


def words_of(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), WORD_SPACE), "")
