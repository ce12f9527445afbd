"""Remove lines that repeat an earlier line of the corpus, exactly or but for one word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingmart.llm.common import computed, read, stored, words_of

#: Lines with fewer words count as repeated only when they are equal.
NEAR_WORDS = 8
#: Room for line numbers below a document's id in the order of lines.
_LINES = 1 << 31


def _half_keys(words: Column, n: Column) -> list[Column]:
    """Keys that two lines share if they differ by one word.

    The differing word lies in one half, so the other half is equal, counted
    from the start or from the end of the line.  A line also has the keys of
    lines one word shorter, which it equals after losing a word.
    """
    keys = []
    for size in (n, n - 1):
        half = F.floor(size / 2).cast("int")
        keys += [F.xxhash64(F.lit(0), size, F.slice(words, F.lit(1), half)),
                 F.xxhash64(F.lit(1), size, F.slice(words, n - size + half + 1, size - half))]
    return keys


def _variants(lines: DataFrame) -> DataFrame:
    """One row per word of each line ``(key, first, words, n)``: the hash of the line without that word.

    A line's hash is the exclusive or of hashes of its words with their places,
    so running values before and after a word give that of the line without it.
    """
    placed = lines.select("key", "first", "n", F.posexplode("words").alias("at", "word"))
    before = Window.partitionBy("key").orderBy("at")
    whole = Window.partitionBy("key")
    stay, move = F.xxhash64("word", "at"), F.xxhash64("word", F.col("at") - 1)
    return placed.select("key", "first", "n", "at", F.bit_xor(stay).over(before).bitwiseXOR(stay).bitwiseXOR(
        F.bit_xor(move).over(before)).bitwiseXOR(F.bit_xor(move).over(whole)).alias("rest"),
        F.bit_xor(stay).over(whole).alias("full"))


def _near_lines(lines: DataFrame) -> DataFrame:
    """``(key, other)``: distinct lines and the earliest line from which they differ by one word, if that is earlier.

    Lines that are equal without the word at one place differ by at most that
    word, all of them from each other, and so does a line from those that equal
    it without a word.  Every such set is reduced to its earliest line, so no
    pairs of its members are made.
    """
    variants = stored(_variants(lines))
    replaced = variants.select("key", "first", F.col("rest").alias("variant"), F.col("at").alias("place"), "n")
    whole = variants.where("at = 0").select("key", "first", F.col("full").alias("variant"), F.col("n").alias("size"))
    longer = variants.select("key", "first", F.col("rest").alias("variant"), (F.col("n") - 1).alias("size"))
    same = replaced.groupBy("variant", "place", "n").agg(F.min("first").alias("other"), F.max("first").alias("last"))
    by_place = (replaced.join(same.where("other < last"), ["variant", "place", "n"])
                .where("other < first").select("key", "first", "other"))
    shorter = whole.groupBy("variant", "size").agg(F.min("first").alias("other"))
    inserted = longer.join(shorter, ["variant", "size"]).where("other < first").select("key", "first", "other")
    grown = longer.groupBy("variant", "size").agg(F.min("first").alias("other"))
    deleted = whole.join(grown, ["variant", "size"]).where("other < first").select("key", "first", "other")
    return by_place.union(inserted).union(deleted)


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether two arrays of words differ by at most one replaced, added or lost word."""
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    # the first place where they differ; past the end when one begins with the other
    differs = F.transform(F.sequence(F.lit(0), shorter), lambda i: (i == shorter) | (F.get(a, i) != F.get(b, i)))
    at = F.array_position(differs, True).cast("int")
    rest = lambda words: F.slice(words, at + 1 - (longer - F.size(words)), F.lit(1 << 30))
    return (longer - shorter <= 1) & ((at > shorter) | (rest(a) == rest(b)))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every document with the lines that an earlier document or line already has.

    Lines are compared by their words.  A line is removed when an earlier line
    (by ``doc_id``, then place) has the same words, or, from ``NEAR_WORDS`` words
    on, all but one replaced, added or lost word.  Lines are judged on the input,
    not on what is left.  Returns ``doc`` (the input row as a struct), ``n_lines``,
    ``n_removed`` and ``kept_text``, the other lines with their own white space.

    Lines without a word are never removed; a null text has no lines and stays
    null.  Repeated rows hold the same lines at the same places, so neither is
    earlier.  Rows without ``doc_id`` come before all others.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    text = F.col("doc.text").cast("string")
    rows = rows.select("doc", F.coalesce(F.col("doc.doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
                       F.xxhash64(text).alias("copy"))
    lines = rows.select("id", "copy", F.posexplode(F.split(text, "\n")).alias("place", "line"))
    lines = computed(lines, words=words_of(F.col("line"))).where(F.size("words") > 0)
    order = (F.col("id").cast("decimal(20,0)") * _LINES + F.col("place")).cast("decimal(38,0)")
    n = F.size("words")
    halves = [F.when(n >= NEAR_WORDS, k).alias(f"half{i}") for i, k in enumerate(_half_keys(F.col("words"), n))]
    names = [f"half{i}" for i in range(len(halves))]
    keyed = lines.select("id", "copy", "place", order.alias("order"), F.xxhash64("words").alias("key"), *halves)
    distinct = stored(keyed.groupBy("key").agg(F.min("order").alias("first"), *(F.min(h).alias(h) for h in names)))

    halves = distinct.where("half0 is not null").select("key", F.explode(F.array(*names)).alias("half"))
    met = halves.groupBy("half").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least < most")
    maybe = halves.join(met, "half").select("key").distinct().join(distinct.select("key", "first"), "key")
    found = (lines.select("line", order.alias("first"), F.xxhash64("words").alias("key"))
             .join(maybe, ["key", "first"]).dropDuplicates(["key"]))
    texts = stored(found.select("key", "first", words_of(F.col("line")).alias("words")).withColumn("n", F.size("words")))

    near = _near_lines(texts).where("other < first").groupBy("key").agg(F.min("other").alias("other"))
    pair = near.join(texts.select("key", "words"), "key").join(
        texts.select(F.col("first").alias("other"), F.col("words").alias("other_words")), "other")
    checked = pair.where(_one_word_apart(F.col("words"), F.col("other_words"))).select(
        "key", F.lit(True).alias("near")).distinct()

    known = distinct.select("key", "first").join(checked, "key", "left")
    removed = (keyed.select("id", "copy", "place", "order", "key").join(known, "key")
               .where((F.col("order") > F.col("first")) | F.col("near"))
               .groupBy("id", "copy").agg(F.collect_set("place").alias("removed")))
    result = rows.join(removed, ["id", "copy"], "left")
    result = computed(result, text=text, lines=F.split(text, "\n"), removed=F.coalesce("removed", F.array().cast("array<int>")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    kept = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    return result.select("doc", F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
                         F.size("removed").cast("long").alias("n_removed"),
                         F.when(F.size("removed") == 0, F.col("text")).otherwise(kept).alias("kept_text"))


def repeated_lines_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Lines of each document, how many repeat earlier ones, and a digest of the text that stays."""
    found = repeated_lines(read(spark, data_root, "documents"))
    return found.select("doc.doc_id", "n_lines", "n_removed",
                        F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"))
