"""Mix sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingmart.llm.common import read, stored, words_of

#: Documents that one task sorts at a time.
ROWS_PER_BUCKET = 10_000


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    ``share`` times all sizes is dealt out by weight.  No target exceeds ``most``
    times its source's size; what that leaves over is dealt again by weight among
    the others.  With sources in the order in which they reach their limit, the
    level of the rest follows from running sums.
    """
    limit = most * F.col("source_size")
    sizes = sizes.withColumn("full_at", limit / F.col("weight"))
    order = Window.orderBy("full_at", "none", "source")
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = (share * F.sum("source_size").over(everything)
            - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
    weights = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sizes = sizes.withColumn("level", left / weights)
    # levels rise as long as sources reach their limit, and fall beyond the first that doesn't
    level = F.max("level").over(everything)
    return sizes.withColumn("target", F.when(F.col("full_at") <= level, limit).otherwise(F.col("weight") * level)).drop(
        "full_at", "level")


def _key(docs: DataFrame) -> Column:
    """The share, from 0 to 1, of exponential keys at this weight's rate that are smaller than the document's own."""
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return 1 - F.pow(chance, 1 / F.col("weight"))


def mix(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """How often each document of ``(doc_id, source, size, weight, ...)`` is taken to meet its source's target.

    ``targets`` has ``none`` (whether the source is null), ``source``,
    ``source_size`` and ``target``.  A target takes each document of its source
    once per complete epoch it covers.  The rest of it is a sample: documents
    draw an exponential key whose rate is their weight, are sorted by it within
    the source, and are taken while at least half of the document fits in what
    running sums of sizes leave of the budget.  Keys come from ``doc_id``, so
    reruns agree.

    Sorting goes by ranges of the key, so no source is sorted in one task.  Adds
    ``source_size``, ``target`` and ``times``.  Documents of size zero are taken
    with the sample's last complete epoch; an empty table gives no rows.
    """
    table = docs.withColumns({"none": F.col("source").isNull(), "source": F.coalesce("source", F.lit(""))})
    parts = max(1, -(-table.count() // ROWS_PER_BUCKET))
    table = table.withColumn("key", _key(table)).withColumn("bucket", F.floor(F.col("key") * parts))
    buckets = table.groupBy("none", "source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("none", "source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    buckets = (buckets.withColumn("before", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
               .join(targets, ["none", "source"]).withColumn("epochs", epochs)
               .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")).drop("bucket_size", "weight"))
    inside = (Window.partitionBy("none", "source", "bucket").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = F.col("before") + F.sum("size").over(inside) - F.col("size") / 2
    return (table.join(buckets, ["none", "source", "bucket"])
            .withColumn("times", (F.col("epochs") + (reached < F.col("budget")).cast("long")).cast("long"))
            .withColumn("source", F.when(~F.col("none"), F.col("source")))
            .drop("none", "bucket", "key", "before", "budget", "epochs"))


def sized_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, source, size, weight)``: words per document, and a weight from its quality label.

    Documents labelled good weigh twice, and those labelled bad half, what
    unlabelled ones do.
    """
    quality = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    weight = F.when(F.col("quality") > 0, 2.0).when(F.col("quality") <= 0, 0.5).otherwise(1.0)
    sized = docs.select("doc_id", F.col("source").cast("string"), F.size(words_of(F.col("text"))).cast("long").alias("size"))
    return stored(sized.join(quality, "doc_id", "left").withColumn("weight", weight).drop("quality"))


def cyclic_targets(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5) -> DataFrame:
    """Targets of sources that weigh ``weights``, repeating, in order of their names (null last)."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("source"), "source_size")
    place = (F.row_number().over(Window.orderBy("none", "source")) - 1) % len(weights)
    return source_targets(sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place)), share)


def mix_sources_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Words that the mix takes of every document, one and a half times the corpus in all."""
    docs = sized_documents(read(spark, data_root, "documents"), read(spark, data_root, "labels"))
    mixed = mix(docs, cyclic_targets(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))
