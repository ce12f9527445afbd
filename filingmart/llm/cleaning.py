"""Quality rules that clean texts line by line and reject those that lose too much."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmart.llm.common import computed, read, words_of

SYMBOLS = r"[#*$%&|<>]+"
#: Characters that end a sentence, a quotation, a list item or a heading.
LINE_ENDS = list(".!?:;,…)]}\"'»”’。！？")
#: Phrases of notices that sites and repositories add to their pages.
BOILERPLATE = ["all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
               "enable javascript", "released under the", "subscribe to our newsletter", "lorem ipsum"]


def _line_fails(line: Column, length: Column, symbols: Column) -> Column:
    """Whether a line breaks a punctuation, navigation or boilerplate rule (cheap conditions come first)."""
    separators = length - F.length(F.replace(line, F.lit("|"), F.lit("")))
    unended = (length >= 200) & ~F.substring(F.rtrim(line), -1, 1).isin(LINE_ENDS)
    notice = (length < 200) & F.exists(F.array(F.lower(line)), lambda low: reduce(
        or_, (F.contains(low, F.lit(phrase)) for phrase in BOILERPLATE)))
    return (symbols * 10 > length) | ((symbols >= 3) & (separators >= 3) & (separators * 40 > length)) | unended | notice


def _repeated_words(table: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in three-word windows that the text has twice or more.

    Each window becomes one number, part of its hash above its position, so sorting the
    numbers brings equal windows together.  In long texts some others meet by chance, so
    those that met are compared once more by a whole hash.
    """
    table = computed(table, n_words=F.size("words").cast("long"), bits=F.length(F.bin(F.size("words").cast("long"))))
    hashed = lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(3)))
    windows = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 3, F.lit(0))),
                          lambda i: F.call_function("shiftleft", F.call_function("shiftrightunsigned", hashed(i), F.col("bits")),
                                                    F.col("bits")).bitwiseOR(i.cast("long")))
    table = computed(table, windows=F.sort_array(windows), low=F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")))

    def repeats(x: Column, j: Column) -> Column:
        same = lambda other: F.call_function("shiftrightunsigned", x.bitwiseXOR(other), F.col("bits")) == 0
        return same(F.get("windows", j - 1)) | same(F.get("windows", j + 1))

    def whole(x: Column) -> Column:
        place = x.bitwiseAND(F.col("low") - 1)
        return F.struct(F.xxhash64(F.lit("whole"), *(F.get("words", place.cast("int") + k) for k in range(3))).alias("hash"), place.alias("place"))

    table = computed(table, met=F.sort_array(F.transform(F.filter("windows", repeats), whole)))
    equal = F.filter("met", lambda x, j: F.coalesce(x["hash"] == F.get("met", j - 1)["hash"], F.lit(False))
                     | F.coalesce(x["hash"] == F.get("met", j + 1)["hash"], F.lit(False)))
    table = computed(table, places=F.sort_array(F.transform(equal, lambda x: x["place"])))
    start = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-3).cast("long").alias("last"))
    covered = F.aggregate("places", start, lambda s, p: F.struct(
        (s["covered"] + F.least(p - s["last"], F.lit(3))).alias("covered"), p.alias("last")), lambda s: s["covered"])
    return table.withColumn("n_repeat_words", covered).drop("windows", "low", "met", "places", "bits")


def apply_quality_rules(docs: DataFrame, least_kept: float = 0.5) -> DataFrame:
    """Clean every document line by line, then judge it as a whole.

    Returns one row per document: ``doc`` (the input row as a struct),
    ``clean_text`` (its text without failed lines), counts and ``kept``.  A
    document is rejected when it has fewer than 50 words, when over half of them
    lie in repeated three-word windows, or when cleaning leaves less than
    ``least_kept`` of its characters.

    A null text counts as empty, so it is rejected and its clean text is empty.
    Repeated rows are judged each on their own; an empty table gives no rows.
    """
    text = F.coalesce(F.col("doc.text").cast("string"), F.lit(""))
    table = docs.select(F.struct("*").alias("doc"))
    table = computed(table, text=text, words=words_of(F.col("doc.text")), lines=F.transform(
        F.split(text, "\n"), lambda l: F.struct(
            l.alias("line"), F.length(l).alias("length"), (F.length(l) - F.length(F.regexp_replace(l, SYMBOLS, ""))).alias("symbols"))))
    worded = F.filter("lines.line", lambda l: l.rlike(r"[^\x20\x09-\x0D]"))
    table = computed(_repeated_words(table), worded=worded, good=F.filter(
        "lines", lambda l: ~_line_fails(l["line"], l["length"], l["symbols"]))["line"])
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    table = computed(table, clean_text=F.array_join("good", "\n"), base_failed=base_failed)
    return table.select(
        "doc", "clean_text", "n_words", F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.aggregate("lines.symbols", F.lit(0).cast("long"), lambda s, n: s + n).alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.length("clean_text") >= least_kept * F.length("text"))).alias("kept"))


def quality_rules_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Quality counts and verdict for all documents."""
    judged = apply_quality_rules(read(spark, data_root, "documents"))
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
