"""Joins that stay balanced when one key holds a large share of the rows.

A filing can hold a large share of all numbers, so joining a per-filing
table (totals, submission rows) onto facts would put that filing in one
task.  Keys whose row count exceeds ``rows_per_split`` are split: their
rows on the large side are spread over ``ceil(count / rows_per_split)``
parts by a hash of the row, and their rows on the small side are copied to
every part.  The join then runs on (key, part).

The list of hot keys is at most total rows / ``rows_per_split`` long (a
million keys for 10^12 rows at the default), a bound that holds whatever
the data, so it is broadcast.  It is built inside the same plan, so the
check costs one extra partial aggregation over the key columns and no
separate job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SPLIT = 1_000_000
# Buckets of keys that are counted before single keys are.
KEY_BUCKETS = 4096


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def hot_keys(counts: DataFrame, key, count_col: str, rows_per_split: int | None = None) -> DataFrame:
    """Keys with more than ``rows_per_split`` rows and the number of parts for each.

    ``key`` is a column name or a list of them.
    """
    rows_per_split = rows_per_split or ROWS_PER_SPLIT
    return counts.where(F.col(count_col) > rows_per_split).select(
        *_keys(key), F.ceil(F.col(count_col) / F.lit(rows_per_split)).cast("int").alias("_parts"))


def crowded_keys(rows: DataFrame, key, rows_per_split: int | None = None) -> DataFrame:
    """:func:`hot_keys` of a table with very many keys, which are not all shuffled to be counted.

    Rows are first counted per bucket of keys.  Only keys of buckets with more than
    ``rows_per_split`` rows can be hot, and only those are counted one by one.
    """
    keys = _keys(key)
    marked = rows.select(*keys, F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS)).alias("_bucket"))
    crowded = marked.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > (rows_per_split or ROWS_PER_SPLIT))
    counts = marked.join(F.broadcast(crowded.select("_bucket")), "_bucket", "left_semi").groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return hot_keys(counts, key, "_n", rows_per_split)


def salted_join(big: DataFrame, small: DataFrame, key, hot: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``small`` onto ``big`` on ``key`` with hot keys split into parts.

    ``hot`` comes from :func:`hot_keys`.  Every row of ``big`` meets exactly
    the ``small`` rows of its key, so the result equals the plain join.
    """
    keys = _keys(key)
    hot = F.broadcast(hot)
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in big.columns])
    big_parts = big.join(hot, keys, "left").withColumn(
        "_part", F.when(F.col("_parts").isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col("_parts"))).cast("int")
    ).drop("_parts")
    small_parts = small.join(hot, keys, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_parts"), F.lit(1)) - 1))).drop("_parts")
    return big_parts.join(small_parts, [*keys, "_part"], how).drop("_part")
