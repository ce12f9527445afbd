"""Standard metrics suggested for filers' own ones, by the words of their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmart import session
from filingmart.sources.tables import read_table


def _words(definitions: DataFrame) -> DataFrame:
    """Distinct sets of label words with an id; definitions with equal sets are compared once."""
    words = F.array_sort(F.array_distinct(F.array_remove(F.split(F.coalesce(F.lower("tlabel"), F.lit("")), " "), "")))
    return definitions.select("tag", "version", "custom", words.alias("words"))


def suggest_standard_tags(tags: DataFrame) -> DataFrame:
    """For each custom definition the standard one whose label shares most of its words.

    The similarity is the share of common words among all words of both labels.  Rare
    words come first in every label.  A standard label of similarity ``s`` or more must
    share one of the first words of the custom one: all but the last ``ceil(s * n) - 1`` of
    its ``n`` words.  So the search runs in rounds of falling ``s``.  Each round meets the
    labels still without a match only at their first words, and settles those whose
    best standard label reaches ``s``; the last round takes any common word.

    Labels without a common word, or without words, have similarity 0 and no tag.
    """
    known = _words(tags.where("abstract = 0").select("tag", "version", "custom", "tlabel").distinct())
    standard = known.where("custom = 0 AND size(words) > 0").groupBy("words").agg(F.min("tag").alias("standard_tag"))
    custom = known.where("custom = 1")
    open_labels = custom.where("size(words) > 0").select("words").distinct()

    # words that no standard label has meet nothing, so only the others are ordered, rarest first
    counts = standard.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def by_rarity(labels: DataFrame) -> DataFrame:
        each = labels.select("*", F.explode("words").alias("word")).join(counts, "word")
        others = [F.first(c).alias(c) for c in labels.columns if c != "words"]
        return each.groupBy("words").agg(F.sort_array(F.collect_list(F.struct("n", "word"))).alias("ranked"), *others) \
            .withColumn("ranked", F.col("ranked.word"))

    standard = session.checkpoint(by_rarity(standard).select(F.col("words").alias("standard_words"), "ranked", "standard_tag"))
    open_labels = session.checkpoint(by_rarity(open_labels))
    found = []
    for least in (0.8, 0.5, 0.25, 0.0):
        def first_words(words: str, ranked: str) -> F.Column:
            # at least ceil(least * n) words are common, all of them among the ranked ones
            needed = F.greatest(F.ceil(F.lit(least) * F.size(words) - 1e-9), F.lit(1))
            return F.explode(F.slice(F.col(ranked), 1, F.greatest(F.size(ranked) - needed + 1, F.lit(0)).cast("int"))).alias("word")

        left = open_labels.select("words", first_words("words", "ranked"))
        right = standard.select("standard_words", "standard_tag", first_words("standard_words", "ranked"))
        shared = F.size(F.array_intersect("words", "standard_words"))
        similarity = shared / (F.size("words") + F.size("standard_words") - shared)
        best = (left.join(right, "word").withColumn("similarity", similarity).where(F.col("similarity") >= least)
                .groupBy("words").agg(F.min(F.struct((-F.col("similarity")).alias("s"), "standard_tag")).alias("best")))
        best = session.checkpoint(best.select("words", "best.standard_tag", (-F.col("best.s")).alias("similarity")))
        found.append(best)
        open_labels = session.checkpoint(open_labels.join(best, "words", "left_anti"))
    matches = found[0]
    for more in found[1:]:
        matches = matches.unionByName(more)
    return custom.join(matches, "words", "left").select(
        "tag", "version", "standard_tag", F.coalesce("similarity", F.lit(0.0)).alias("similarity"))


def suggest_standard_tags_job(spark: SparkSession, root: str) -> DataFrame:
    return suggest_standard_tags(read_table(spark, root, "fs_tag"))


# Reference SQL (DuckDB): all pairs of definitions.
SUGGEST_STANDARD_TAGS_SQL = """
WITH d AS (SELECT DISTINCT tag, version, custom,
                  list_distinct(list_filter(string_split(lower(coalesce(tlabel, '')), ' '), lambda w: w <> '')) AS words
           FROM fs_tag WHERE abstract = 0),
     s AS (SELECT words, min(tag) AS standard_tag FROM d WHERE custom = 0 GROUP BY words),
     pairs AS (SELECT c.tag, c.version, s.standard_tag, len(list_intersect(c.words, s.words)) AS shared,
                      len(c.words) + len(s.words) AS total
               FROM d c, s WHERE c.custom = 1),
     best AS (SELECT tag, version, standard_tag, shared / (total - shared) AS similarity,
                     row_number() OVER (PARTITION BY tag, version ORDER BY shared / (total - shared) DESC, standard_tag) AS place
              FROM pairs WHERE shared > 0)
SELECT d.tag, d.version, standard_tag, CAST(coalesce(similarity, 0) AS DOUBLE) AS similarity
FROM d LEFT JOIN best ON d.tag = best.tag AND d.version = best.version AND place = 1 WHERE custom = 1
"""
