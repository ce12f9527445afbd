"""Summary statistics of every numeric column of a result, and exact quantiles.

Exact quantiles (linear interpolation at (n-1)q, as pandas does) never hold a
whole column or group in one task: quartiles of columns are looked up near the
values that a sketch gives, those of many groups by a distributed selection.
The approximate variant takes the sketch's values (``percentile_approx``, of
bounded size, merged across tasks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUARTILES = [0.25, 0.5, 0.75]
# percentile_approx accuracy: rank error at most count / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000

DESCRIBE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("p25", T.DoubleType()),
    T.StructField("p50", T.DoubleType()),
    T.StructField("p75", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
])


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def describe_numeric(df: DataFrame, approx: bool = False) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each numeric column.

    Exact quartiles take two passes over the columns stacked into one (column,
    value) table.  The first gives all other statistics and, from a sketch, two
    values around each quartile.  The second counts the values below the two and
    each value between them, where the quartile's rank is then looked up
    (:func:`_between`).  Approximate quartiles come straight from the sketch.
    """
    columns = numeric_columns(df)
    if not columns:
        return df.sparkSession.createDataFrame([], DESCRIBE_SCHEMA)
    if approx:
        return _describe_approx(df, columns)
    from filingmart import session

    stacked = session.checkpoint(df.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}`").cast("double").alias("x"))
        for name in columns]))))
    # The sketch's ranks are off by at most 1 / APPROX_ACCURACY of all values.  Should a
    # quartile still lie outside, the search starts again with more room around it.
    room = 3 / APPROX_ACCURACY
    while True:
        around = [min(max(q + side, 0.0), 1.0) for q in QUARTILES for side in (-room, room)]
        summary = session.checkpoint(stacked.groupBy("column_name").agg(
            F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
            F.min("x").alias("min"), F.max("x").alias("max"), F.percentile_approx("x", around, APPROX_ACCURACY).alias("around")))
        found = session.checkpoint(_between(stacked, summary))
        if found.where("missed").isEmpty():
            break
        room *= 10
    quartiles = found.groupBy("column_name").agg(
        *[F.max(F.when(F.col("i") == i, F.col("value"))).alias(name) for i, name in enumerate(("p25", "p50", "p75"))])
    return summary.join(quartiles, "column_name", "left").select(*DESCRIBE_SCHEMA.names)


def _between(stacked: DataFrame, summary: DataFrame) -> DataFrame:
    """Each column's quartiles ``i``, looked up among the values between the two around them.

    Few values lie there: about 6 / APPROX_ACCURACY of all, equal ones counted as one.
    Columns with few values are looked up among all of them.  ``missed`` tells that a
    quartile lies outside.
    """
    few = F.col("count") <= APPROX_ACCURACY
    position = lambda q: (F.col("count") - 1) * F.lit(q)
    wanted = F.array(*[F.struct(
        F.lit(i).alias("i"), position(q).alias("position"),
        F.when(few, F.col("min")).otherwise(F.col("around")[2 * i]).alias("low"),
        F.when(few, F.col("max")).otherwise(F.col("around")[2 * i + 1]).alias("high")) for i, q in enumerate(QUARTILES)])
    # One row for each column of the result, so this broadcast does not grow with the data.
    brackets = F.broadcast(summary.where("count > 0").select("column_name", wanted.alias("wanted")))
    counts = (stacked.join(brackets, "column_name").select("column_name", "x", F.inline("wanted")).where("x <= high")
              .groupBy("column_name", "i", "position", F.when(F.col("x") >= F.col("low"), F.col("x")).alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))
    ascending = Window.partitionBy("column_name", "i").orderBy(F.asc_nulls_first("value"))
    ranked = counts.withColumn("upto", F.sum("n").over(ascending.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    at = lambda rank: F.min(F.when(F.col("upto") > rank, F.col("value")))
    ends = ranked.groupBy("column_name", "i", "position").agg(
        at(F.floor("position")).alias("lower"), at(F.ceil("position")).alias("upper"),
        F.coalesce(F.max(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("below"))
    missed = (F.col("below") > F.floor("position")) | F.col("upper").isNull()
    value = F.col("lower") + (F.col("upper") - F.col("lower")) * (F.col("position") - F.floor("position"))
    return ends.select("column_name", "i", value.alias("value"), missed.alias("missed"))


def _describe_approx(df: DataFrame, columns: list[str]) -> DataFrame:
    aggs = []
    for i, name in enumerate(columns):
        x = F.col(f"`{name}`").cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.percentile_approx(x, QUARTILES, APPROX_ACCURACY).alias(f"q{i}"),
                 F.max(x).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 F.col(f"c{i}").cast("bigint").alias("count"),
                 F.col(f"m{i}").alias("mean"),
                 F.col(f"s{i}").alias("std"),
                 F.col(f"lo{i}").alias("min"),
                 F.col(f"q{i}")[0].cast("double").alias("p25"),
                 F.col(f"q{i}")[1].cast("double").alias("p50"),
                 F.col(f"q{i}")[2].cast("double").alias("p75"),
                 F.col(f"hi{i}").alias("max"))
        for i, name in enumerate(columns)])
    return wide.select(F.inline(rows))


def describe_numeric_approx(df: DataFrame) -> DataFrame:
    return describe_numeric(df, approx=True)


# Distributed exact quantiles -------------------------------------------------

# Histogram buckets per narrowing pass, and the bracket size small enough to
# be gathered and sorted in one task.
SELECT_BUCKETS = 1024
SELECT_GATHER = 1_000_000
SELECT_MAX_PASSES = 12


def exact_percentiles(df: DataFrame, keys: list[str], value: str, quantiles: list[float]) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group, at any scale.

    For each group of ``n`` non-NULL values and each q the result is the
    value at position (n-1)q of the sorted values, interpolated between its
    two neighbours (as pandas and numpy do).  Nothing holds a whole group:
    each target rank keeps a value bracket [lo, hi] and the number of values
    below it; one pass counts the bracket's values in equal-width buckets
    (a partial aggregation, per target and bucket) and the bracket shrinks
    to the bucket holding the target rank.  A bracket with one distinct value
    is done, however often the value occurs; when one holds few values, those
    are gathered and sorted.  The two neighbours of a position between ranks
    are separate targets, so common values on both sides are never gathered.

    Returns ``keys``, ``n`` and one DOUBLE column ``q<i>`` per quantile.
    """
    from filingmart import session
    from filingmart.operators.skew import hot_keys, salted_join

    spark = df.sparkSession
    data = df.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    stats = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("_x").alias("_mn"),
                                    F.max("_x").alias("_mx"))
    stats = session.checkpoint(stats)
    # Groups with very many values are split over several tasks whenever the
    # values meet their targets (see operators.skew).
    hot = session.checkpoint(hot_keys(stats, keys, "n"))
    targets = stats.select(
        *keys, "n", F.explode(F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q"))
                                         for i, q in enumerate(quantiles)])).alias("_t"),
        "_mn", "_mx")
    pos = (F.col("n") - 1).cast("double") * F.col("_t.q")
    targets = targets.select(
        *keys, "n", F.col("_t.qi").alias("qi"),
        F.floor(pos).cast("long").alias("k"),
        (pos - F.floor(pos)).alias("frac"),
        F.col("_mn").alias("lo"), F.col("_mx").alias("hi"),
        F.lit(0).cast("long").alias("below"), F.col("n").alias("inside"))
    # two targets for each quantile: the lower neighbour (even qi) and the upper one (odd qi)
    upper = F.least(F.col("k") + F.when(F.col("frac") > 0, 1).otherwise(0), F.col("n") - 1)
    sides = F.array(F.struct((F.col("qi") * 2).alias("qi"), F.col("k").alias("k")),
                    F.struct((F.col("qi") * 2 + 1).alias("qi"), upper.alias("k")))
    targets = session.checkpoint(targets.withColumn("_side", F.explode(sides)).select(
        *keys, "n", "_side.qi", "_side.k", F.col("_side.k").alias("k2"), "frac", "lo", "hi", "below", "inside"))
    done_cols = [*keys, "n", "qi", "k", "k2", "frac", "lo", "hi", "below", "inside"]
    passes = 0
    while passes < SELECT_MAX_PASSES:
        active = targets.where((F.col("inside") > SELECT_GATHER) & (F.col("lo") < F.col("hi")))
        if active.isEmpty():
            break
        passes += 1
        width = (F.col("hi") - F.col("lo")) / F.lit(float(SELECT_BUCKETS))
        bucket = F.least(F.floor((F.col("_x") - F.col("lo")) / width).cast("int"), F.lit(SELECT_BUCKETS - 1))
        joined = salted_join(data, active.select(*keys, "qi", "lo", "hi"), keys, hot) \
            .where((F.col("_x") >= F.col("lo")) & (F.col("_x") <= F.col("hi")))
        hist = joined.groupBy(*keys, "qi", bucket.alias("b")).agg(
            F.count(F.lit(1)).alias("c"), F.min("_x").alias("bmin"), F.max("_x").alias("bmax"))
        w = Window.partitionBy(*keys, "qi").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.withColumn("before", F.coalesce(F.sum("c").over(w), F.lit(0)))
        located = session.checkpoint(
            hist.join(active.select(*keys, "qi", "k", "k2", "below"), [*keys, "qi"], "inner"))
        start = F.col("below") + F.col("before")
        first = (start <= F.col("k")) & (start + F.col("c") > F.col("k"))
        last = (start <= F.col("k2")) & (start + F.col("c") > F.col("k2"))
        ends = located.groupBy(*keys, "qi").agg(F.min(F.when(first, F.col("b"))).alias("fb"),
                                                F.max(F.when(last, F.col("b"))).alias("lb"))
        narrowed = located.join(ends, [*keys, "qi"], "inner").groupBy(*keys, "qi").agg(
            F.min(F.when(F.col("b") == F.col("fb"), F.col("bmin"))).alias("nlo"),
            F.max(F.when(F.col("b") == F.col("lb"), F.col("bmax"))).alias("nhi"),
            F.min(F.when(F.col("b") == F.col("fb"), start)).alias("nbelow"),
            F.sum(F.when((F.col("b") >= F.col("fb")) & (F.col("b") <= F.col("lb")), F.col("c"))).alias("ninside"))
        updated = targets.join(narrowed, [*keys, "qi"], "left").select(
            *keys, "n", "qi", "k", "k2", "frac",
            F.coalesce("nlo", "lo").alias("lo"), F.coalesce("nhi", "hi").alias("hi"),
            F.coalesce("nbelow", "below").alias("below"), F.coalesce("ninside", "inside").alias("inside"))
        targets = session.checkpoint(updated.select(*done_cols))
    # Gather each bracket's values (few by now) and pick the two ranks.
    several = targets.where(F.col("lo") < F.col("hi"))
    gathered = salted_join(data, several.select(*keys, "qi", "lo", "hi"), keys, hot) \
        .where((F.col("_x") >= F.col("lo")) & (F.col("_x") <= F.col("hi"))) \
        .groupBy(*keys, "qi").agg(F.array_sort(F.collect_list("_x")).alias("_v"))
    value_at = F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(
        F.element_at("_v", (F.col("k") - F.col("below") + 1).cast("int")))
    side = lambda odd: F.max(F.when(F.col("qi") % 2 == odd, F.col("_value")))
    picked = (targets.join(gathered, [*keys, "qi"], "left").withColumn("_value", value_at)
              .groupBy(*keys, "n", F.floor(F.col("qi") / 2).cast("int").alias("qi"))
              .agg(side(0).alias("a"), side(1).alias("b"), F.first("frac").alias("frac")))
    result = picked.select(*keys, "n", "qi", (F.col("a") + (F.col("b") - F.col("a")) * F.col("frac")).alias("v"))
    return result.groupBy(*keys, "n").pivot("qi", list(range(len(quantiles)))).agg(F.first("v")) \
        .select(*keys, "n", *[F.col(str(i)).alias(f"q{i}") for i in range(len(quantiles))])
