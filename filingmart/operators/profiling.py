"""Profiles of the number, presentation and tag tables.

These jobs describe the delivered data: tag usage, distinct counts, value
distributions, duplicates and conflicts, coverage between numbers and
presentation lines.  Wherever a count of pairs or rows per key is needed,
both sides are first reduced to per-key counts by partial aggregation so
that the join moves one row per key, not one row per number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingmart import schemas
from filingmart.functions.expressions import normalize_label
from filingmart.functions.stats import exact_percentiles
from filingmart.operators.skew import crowded_keys, hot_keys, salted_join
from filingmart.sources.tables import read_table

PRIMARY_STATEMENTS = ["BS", "IS", "CF"]
# Relative standard deviation of the distinct-count sketch (5 sigma < 5%).
DISTINCT_RSD = 0.01
# Below this estimate a group's distinct count is recomputed exactly.
EXACT_BELOW = 1_000
QUANTILE_ACCURACY = 10_000


def tag_usage_by_quarter(num: DataFrame) -> DataFrame:
    return num.groupBy("src_year", "src_quarter", "tag", "version").agg(
        F.count_distinct("adsh").alias("n_filings"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null_values"))


def approx_distinct_tags_per_quarter(num: DataFrame) -> DataFrame:
    """Per quarter: exact rows and sketched distinct tags and filings.

    Distinct counts come from HyperLogLog++ sketches.  Groups whose estimate is
    small are recounted exactly; that recount only touches groups with few
    distinct values, so it stays cheap at any scale.
    """
    tag_key = F.when(F.col("tag").isNotNull(), F.struct("tag", "version"))
    est = num.groupBy("src_year", "src_quarter").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(tag_key, DISTINCT_RSD).alias("approx_tags"),
        F.approx_count_distinct("adsh", DISTINCT_RSD).alias("approx_filings"))
    small = est.where((F.col("approx_tags") < EXACT_BELOW) | (F.col("approx_filings") < EXACT_BELOW)) \
        .select("src_year", "src_quarter")
    exact = num.join(small, ["src_year", "src_quarter"], "left_semi").groupBy("src_year", "src_quarter").agg(
        F.count_distinct(tag_key).alias("_tags"), F.count_distinct("adsh").alias("_filings"))
    joined = est.join(exact, ["src_year", "src_quarter"], "left")
    pick = lambda a, e: F.when(F.col(a) < EXACT_BELOW, F.col(e)).otherwise(F.col(a)).cast("bigint")
    return joined.select("src_year", "src_quarter", F.col("n_rows").cast("bigint"),
                         pick("approx_tags", "_tags").alias("approx_tags"),
                         pick("approx_filings", "_filings").alias("approx_filings"))


def _whole_entity_values(num: DataFrame) -> DataFrame:
    return num.where(F.col("tag").isNotNull() & F.col("value").isNotNull() & F.col("segments").isNull())


def approx_value_quantiles_by_tag(num: DataFrame) -> DataFrame:
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = _whole_entity_values(num).groupBy("tag", "uom").agg(
        F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    return out.select("tag", "uom", F.col("n_values").cast("bigint"),
                      *[F.col("_q")[i].cast(schemas.VALUE_TYPE).alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def custom_tag_share(num: DataFrame) -> DataFrame:
    pairs = num.where(F.col("tag").isNotNull()).select("adsh", "tag", "version").distinct()
    out = pairs.groupBy("adsh").agg(
        F.count(F.lit(1)).alias("n_tags"),
        F.count_if(F.col("version") == F.col("adsh")).alias("n_custom"))
    return out.select("adsh", F.col("n_tags").cast("bigint"), F.col("n_custom").cast("bigint"),
                      (F.col("n_custom").cast("double") / F.col("n_tags").cast("double")).alias("custom_share"))


def filing_completeness(num: DataFrame, pre: DataFrame, sub: DataFrame) -> DataFrame:
    """Per filing: submission present, number and line counts, statements with facts."""
    n = num.where(F.col("adsh").isNotNull()).groupBy("adsh").agg(F.count(F.lit(1)).alias("n_numbers"))
    p = pre.where(F.col("adsh").isNotNull()).groupBy("adsh").agg(F.count(F.lit(1)).alias("n_lines"))
    s = sub.where(F.col("adsh").isNotNull()).select("adsh").distinct().withColumn("in_sub", F.lit(True))
    num_keys = num.where(F.col("tag").isNotNull()).select("adsh", "tag").distinct()
    line_keys = pre.where(F.col("stmt").isin(PRIMARY_STATEMENTS)).groupBy("adsh", "tag").agg(
        *[F.max(F.col("stmt") == c).alias(f"l_{c}") for c in PRIMARY_STATEMENTS])
    stmts = num_keys.join(line_keys, ["adsh", "tag"], "inner").groupBy("adsh").agg(
        *[F.max(f"l_{c}").alias(f"has_{c.lower()}") for c in PRIMARY_STATEMENTS])
    keys = reduce(DataFrame.unionByName, [d.select("adsh") for d in (n, p, s)]).distinct()
    out = keys.join(n, "adsh", "left").join(p, "adsh", "left").join(s, "adsh", "left").join(stmts, "adsh", "left")
    return out.select(
        "adsh", F.coalesce("in_sub", F.lit(False)).alias("in_sub"),
        F.coalesce("n_numbers", F.lit(0)).cast("bigint").alias("n_numbers"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        *[F.coalesce(f"has_{c}", F.lit(False)).alias(f"has_{c}") for c in ("bs", "is", "cf")])


def top_values_per_tag(num: DataFrame, k: int = 10) -> DataFrame:
    """The k largest whole-entity values per (quarter, tag, unit).

    The ranking filter lets Spark keep only the top k per group before the
    shuffle (window group limit), so a hot group never reaches one task whole.
    """
    base = _whole_entity_values(num).where(F.col("coreg").isNull())
    w = Window.partitionBy("src_year", "src_quarter", "tag", "uom").orderBy(
        F.col("value").desc(), F.col("adsh").asc(), F.col("ddate").desc())
    ranked = base.select("src_year", "src_quarter", "tag", "uom", "adsh", "ddate", "value",
                         F.row_number().over(w).alias("rank_no"))
    return ranked.where(F.col("rank_no") <= k).select(
        "src_year", "src_quarter", "tag", "uom", F.col("rank_no").cast("int"), "adsh", "ddate", "value")


def value_outliers_iqr(num: DataFrame, min_rows: int = 20) -> DataFrame:
    """Whole-entity values outside [q1 - 1.5 IQR, q3 + 1.5 IQR] of their tag and unit.

    Quartiles are exact and found by distributed selection, so a (tag, unit)
    holding a large share of all numbers is never gathered in one task.
    """
    base = _whole_entity_values(num)
    quartiles = exact_percentiles(base, ["tag", "uom"], "value", [0.25, 0.75]).where(F.col("n") >= min_rows)
    bounds = quartiles.select("tag", "uom", F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    x = F.col("value").cast("double")
    joined = salted_join(base, bounds, ["tag", "uom"], hot_keys(quartiles, ["tag", "uom"], "n"))
    return joined.where((x < F.col("q1") - 1.5 * iqr) | (x > F.col("q3") + 1.5 * iqr)).select(
        "adsh", "tag", "uom", "ddate", "qtrs", "value", "q1", "q3")


def tag_catalog_enrich(num: DataFrame, tags: DataFrame) -> DataFrame:
    """Numbers labelled with their tag definition (standard label, type, crdr, custom).

    A heavily used tag is split over several tasks for the join.
    """
    definitions = tags.select("tag", "version", "tlabel", "datatype", "crdr", "custom") \
        .dropDuplicates(["tag", "version"])
    uses = num.groupBy("tag", "version").agg(F.count(F.lit(1)).alias("_n"))
    enriched = salted_join(num, definitions, ["tag", "version"], hot_keys(uses, ["tag", "version"], "_n"), "left")
    return enriched.select(
        "adsh", "tag", "version", "ddate", "qtrs", "uom", "segments", "value",
        "tlabel", "datatype", "crdr", "custom")


def explode_segments(num: DataFrame) -> DataFrame:
    """One row per axis=member piece of each dimensional number."""
    pieces = F.filter(F.split(F.col("segments"), ";", -1), lambda s: s != F.lit(""))
    exploded = num.where(F.col("segments").isNotNull()).select(
        "adsh", "tag", "ddate", "qtrs", "uom", "value", F.posexplode(pieces).alias("_pos", "_piece"))
    parts = F.split(F.col("_piece"), "=", 2)
    return exploded.select(
        "adsh", "tag", "ddate", "qtrs", "uom", "value", (F.col("_pos") + 1).cast("int").alias("position"),
        parts[0].alias("axis"),
        F.when(F.size(parts) > 1, parts[1]).alias("member"))


def label_variants_per_tag(pre: DataFrame) -> DataFrame:
    """Raw and normalised label variants per tag and its most common label.

    Labels are counted per (tag, label) first; only those distinct pairs go
    through the Python normaliser (Unicode NFKC has no Spark built-in).
    """
    per_label = pre.groupBy("tag", "plabel").agg(F.count(F.lit(1)).alias("_n"))
    normalised = per_label.withColumn("_norm", normalize_label(F.col("plabel")))
    per_norm = normalised.groupBy("tag", "_norm").agg(F.sum("_n").alias("_n"))
    top = per_norm.where(F.col("_norm").isNotNull()).groupBy("tag").agg(
        F.min_by("_norm", F.struct(-F.col("_n"), F.col("_norm"))).alias("top_label"),
        F.count(F.lit(1)).alias("n_labels"))
    raw = normalised.groupBy("tag").agg(F.sum("_n").alias("n_lines"),
                                        F.count("plabel").alias("n_raw_labels"))
    out = raw.join(top, "tag", "left")
    return out.select("tag", F.col("n_lines").cast("bigint"), F.col("n_raw_labels").cast("bigint"),
                      F.coalesce("n_labels", F.lit(0)).cast("bigint").alias("n_labels"), "top_label")


def largest_filings(num: DataFrame, k: int = 20) -> DataFrame:
    per = num.where(F.col("adsh").isNotNull()).groupBy("adsh").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("tag").alias("n_tags"))
    top = per.orderBy(F.col("n_rows").desc(), F.col("adsh").asc()).limit(k)
    w = Window.orderBy(F.col("n_rows").desc(), F.col("adsh").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "adsh",
                      F.col("n_rows").cast("bigint"), F.col("n_tags").cast("bigint"))


def quarter_load_summary(sub: DataFrame, num: DataFrame, pre: DataFrame) -> DataFrame:
    q = ["src_year", "src_quarter"]
    s = sub.groupBy(*q).agg(F.count(F.lit(1)).alias("sub_rows"), F.count_distinct("adsh").alias("sub_filings"))
    n = num.groupBy(*q).agg(F.count(F.lit(1)).alias("num_rows"), F.count_distinct("adsh").alias("num_filings"))
    p = pre.groupBy(*q).agg(F.count(F.lit(1)).alias("pre_rows"))
    keys = s.select(*q).unionByName(n.select(*q)).unionByName(p.select(*q)).distinct()
    out = keys.join(s, q, "left").join(n, q, "left").join(p, q, "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return out.select(*q, z("sub_rows"), z("num_rows"), z("pre_rows"), z("sub_filings"), z("num_filings"))


def duplicate_number_rows(num: DataFrame) -> DataFrame:
    """Rows delivered more than once as exact copies, with how often each occurs.

    Nearly all rows differ, so counting them before the shuffle would only hold every
    row that a task reads in its memory.  They are dealt out first and counted there.  Rows
    with very many copies are few, and are counted before the shuffle as well.
    """
    cols = num.columns
    marked = num.withColumn("_row", F.xxhash64(*cols))
    often = F.broadcast(crowded_keys(marked, "_row").select("_row"))
    rare = marked.join(often, "_row", "left_anti").repartition(*cols)
    counted = [rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
               for rows in (rare, marked.join(often, "_row", "left_semi"))]
    return counted[0].unionByName(counted[1]).where(F.col("copies") > 1).select(*cols, F.col("copies").cast("bigint"))


FACT_IDENTITY = ["adsh", "tag", "version", "ddate", "qtrs", "uom", "segments", "coreg"]


def conflicting_numbers(num: DataFrame) -> DataFrame:
    # dealt out by fact at once, which serves both steps of the distinct count
    out = num.repartition(*FACT_IDENTITY).groupBy(*FACT_IDENTITY).agg(
        F.count_distinct("value").alias("n_values"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))
    return out.where(F.col("n_values") >= 2).select(
        *FACT_IDENTITY, F.col("n_values").cast("bigint"), "min_value", "max_value")


def version_mismatch_pairs(num: DataFrame, pre: DataFrame) -> DataFrame:
    """Fact pairs whose number and line versions differ, with pair counts."""
    n = num.groupBy("adsh", "tag", F.col("version").alias("num_version")).agg(F.count(F.lit(1)).alias("_a"))
    p = pre.where(F.col("stmt").isin(PRIMARY_STATEMENTS)).groupBy(
        "adsh", "tag", "stmt", F.col("version").alias("pre_version")).agg(F.count(F.lit(1)).alias("_b"))
    paired = n.join(p, ["adsh", "tag"], "inner")
    differ = F.coalesce(F.col("num_version") != F.col("pre_version"), F.lit(True))
    return paired.where(differ).select(
        "adsh", "tag", "stmt", "num_version", "pre_version", (F.col("_a") * F.col("_b")).cast("bigint").alias("pairs"))


def unpresented_numbers(num: DataFrame, pre: DataFrame) -> DataFrame:
    keys = pre.select("adsh", "tag").where(F.col("adsh").isNotNull() & F.col("tag").isNotNull()).distinct()
    per_key = num.groupBy("adsh", "tag").agg(F.count(F.lit(1)).alias("_n"))
    return salted_join(num, keys, ["adsh", "tag"], hot_keys(per_key, ["adsh", "tag"], "_n"), "left_anti") \
        .select(*num.columns)


def orphan_presentation_lines(num: DataFrame, pre: DataFrame) -> DataFrame:
    keys = num.select("adsh", "tag").where(F.col("adsh").isNotNull() & F.col("tag").isNotNull()).distinct()
    return pre.join(keys, ["adsh", "tag"], "left_anti").select(*pre.columns)


def _t(spark, root, name):
    return read_table(spark, root, name)


def tag_usage_by_quarter_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_usage_by_quarter(_t(spark, root, "fs_num"))


def approx_distinct_tags_per_quarter_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_tags_per_quarter(_t(spark, root, "fs_num"))


def approx_value_quantiles_by_tag_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_value_quantiles_by_tag(_t(spark, root, "fs_num"))


def custom_tag_share_job(spark: SparkSession, root: str) -> DataFrame:
    return custom_tag_share(_t(spark, root, "fs_num"))


def filing_completeness_job(spark: SparkSession, root: str) -> DataFrame:
    return filing_completeness(_t(spark, root, "fs_num"), _t(spark, root, "fs_pre"), _t(spark, root, "fs_sub"))


def top_values_per_tag_job(spark: SparkSession, root: str) -> DataFrame:
    return top_values_per_tag(_t(spark, root, "fs_num"))


def value_outliers_iqr_job(spark: SparkSession, root: str) -> DataFrame:
    return value_outliers_iqr(_t(spark, root, "fs_num"))


def tag_catalog_enrich_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_catalog_enrich(_t(spark, root, "fs_num"), _t(spark, root, "fs_tag"))


def explode_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return explode_segments(_t(spark, root, "fs_num"))


def label_variants_per_tag_job(spark: SparkSession, root: str) -> DataFrame:
    return label_variants_per_tag(_t(spark, root, "fs_pre"))


def largest_filings_job(spark: SparkSession, root: str) -> DataFrame:
    return largest_filings(_t(spark, root, "fs_num"))


def quarter_load_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return quarter_load_summary(_t(spark, root, "fs_sub"), _t(spark, root, "fs_num"), _t(spark, root, "fs_pre"))


def duplicate_number_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_number_rows(_t(spark, root, "fs_num"))


def conflicting_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    return conflicting_numbers(_t(spark, root, "fs_num"))


def version_mismatch_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return version_mismatch_pairs(_t(spark, root, "fs_num"), _t(spark, root, "fs_pre"))


def unpresented_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    return unpresented_numbers(_t(spark, root, "fs_num"), _t(spark, root, "fs_pre"))


def orphan_presentation_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_presentation_lines(_t(spark, root, "fs_num"), _t(spark, root, "fs_pre"))


TAG_USAGE_BY_QUARTER_SQL = """
SELECT src_year, src_quarter, tag, version, COUNT(DISTINCT adsh) AS n_filings, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE value IS NULL) AS n_null_values
FROM fs_num GROUP BY ALL
"""

CUSTOM_TAG_SHARE_SQL = """
SELECT adsh, COUNT(*) AS n_tags, COUNT(*) FILTER (WHERE version = adsh) AS n_custom,
       CAST(COUNT(*) FILTER (WHERE version = adsh) AS DOUBLE) / COUNT(*) AS custom_share
FROM (SELECT DISTINCT adsh, tag, version FROM fs_num WHERE tag IS NOT NULL) GROUP BY adsh
"""

FILING_COMPLETENESS_SQL = """
WITH k AS (SELECT adsh FROM fs_num WHERE adsh IS NOT NULL UNION SELECT adsh FROM fs_pre WHERE adsh IS NOT NULL
           UNION SELECT adsh FROM fs_sub WHERE adsh IS NOT NULL),
     f AS (SELECT DISTINCT n.adsh, p.stmt FROM fs_num n JOIN fs_pre p ON n.adsh = p.adsh AND n.tag = p.tag
           WHERE p.stmt IN ('BS', 'IS', 'CF'))
SELECT k.adsh,
       EXISTS (SELECT 1 FROM fs_sub s WHERE s.adsh = k.adsh) AS in_sub,
       (SELECT COUNT(*) FROM fs_num n WHERE n.adsh = k.adsh) AS n_numbers,
       (SELECT COUNT(*) FROM fs_pre p WHERE p.adsh = k.adsh) AS n_lines,
       EXISTS (SELECT 1 FROM f WHERE f.adsh = k.adsh AND f.stmt = 'BS') AS has_bs,
       EXISTS (SELECT 1 FROM f WHERE f.adsh = k.adsh AND f.stmt = 'IS') AS has_is,
       EXISTS (SELECT 1 FROM f WHERE f.adsh = k.adsh AND f.stmt = 'CF') AS has_cf
FROM k
"""

TOP_VALUES_PER_TAG_SQL = """
SELECT * FROM (
  SELECT src_year, src_quarter, tag, uom,
         CAST(row_number() OVER (PARTITION BY src_year, src_quarter, tag, uom
                                 ORDER BY value DESC, adsh ASC, ddate DESC) AS INTEGER) AS rank_no,
         adsh, ddate, value
  FROM fs_num WHERE tag IS NOT NULL AND value IS NOT NULL AND segments IS NULL AND coreg IS NULL)
WHERE rank_no <= 10
"""

VALUE_OUTLIERS_IQR_SQL = """
WITH b AS (SELECT * FROM fs_num WHERE tag IS NOT NULL AND value IS NOT NULL AND segments IS NULL),
     q AS (SELECT tag, uom, quantile_cont(CAST(value AS DOUBLE), 0.25) AS q1,
                  quantile_cont(CAST(value AS DOUBLE), 0.75) AS q3
           FROM b GROUP BY tag, uom HAVING COUNT(*) >= 20)
SELECT b.adsh, b.tag, b.uom, b.ddate, b.qtrs, b.value, q.q1, q.q3
FROM b JOIN q ON b.tag = q.tag AND b.uom = q.uom
WHERE CAST(b.value AS DOUBLE) < q.q1 - 1.5 * (q.q3 - q.q1) OR CAST(b.value AS DOUBLE) > q.q3 + 1.5 * (q.q3 - q.q1)
"""

TAG_CATALOG_ENRICH_SQL = """
SELECT n.adsh, n.tag, n.version, n.ddate, n.qtrs, n.uom, n.segments, n.value, t.tlabel, t.datatype, t.crdr, t.custom
FROM fs_num n LEFT JOIN (SELECT DISTINCT tag, version, tlabel, datatype, crdr, custom FROM fs_tag) t
  ON n.tag = t.tag AND n.version = t.version
"""

EXPLODE_SEGMENTS_SQL = """
WITH p AS (SELECT adsh, tag, ddate, qtrs, uom, value,
                  list_filter(string_split(segments, ';'), lambda x: x <> '') AS pieces
           FROM fs_num WHERE segments IS NOT NULL),
     e AS (SELECT adsh, tag, ddate, qtrs, uom, value, unnest(pieces) AS piece,
                  unnest(range(1, len(pieces) + 1)) AS position FROM p)
SELECT adsh, tag, ddate, qtrs, uom, value, CAST(position AS INTEGER) AS position,
       CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, 1, strpos(piece, '=') - 1) ELSE piece END AS axis,
       CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, strpos(piece, '=') + 1) END AS member
FROM e
"""

LARGEST_FILINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, adsh) AS INTEGER) AS rank_no, adsh, n_rows, n_tags
FROM (SELECT adsh, COUNT(*) AS n_rows, COUNT(DISTINCT tag) AS n_tags FROM fs_num WHERE adsh IS NOT NULL GROUP BY adsh)
ORDER BY n_rows DESC, adsh LIMIT 20
"""

QUARTER_LOAD_SUMMARY_SQL = """
WITH s AS (SELECT src_year, src_quarter, COUNT(*) AS sub_rows, COUNT(DISTINCT adsh) AS sub_filings FROM fs_sub GROUP BY ALL),
     n AS (SELECT src_year, src_quarter, COUNT(*) AS num_rows, COUNT(DISTINCT adsh) AS num_filings FROM fs_num GROUP BY ALL),
     p AS (SELECT src_year, src_quarter, COUNT(*) AS pre_rows FROM fs_pre GROUP BY ALL),
     k AS (SELECT src_year, src_quarter FROM s UNION SELECT src_year, src_quarter FROM n
           UNION SELECT src_year, src_quarter FROM p)
SELECT k.src_year, k.src_quarter, COALESCE(sub_rows, 0) AS sub_rows, COALESCE(num_rows, 0) AS num_rows,
       COALESCE(pre_rows, 0) AS pre_rows, COALESCE(sub_filings, 0) AS sub_filings, COALESCE(num_filings, 0) AS num_filings
FROM k LEFT JOIN s USING (src_year, src_quarter) LEFT JOIN n USING (src_year, src_quarter)
LEFT JOIN p USING (src_year, src_quarter)
"""

DUPLICATE_NUMBER_ROWS_SQL = """
SELECT *, COUNT(*) AS copies FROM fs_num GROUP BY ALL HAVING COUNT(*) > 1
"""

CONFLICTING_NUMBERS_SQL = """
SELECT adsh, tag, version, ddate, qtrs, uom, segments, coreg, COUNT(DISTINCT value) AS n_values,
       MIN(value) AS min_value, MAX(value) AS max_value
FROM fs_num GROUP BY ALL HAVING COUNT(DISTINCT value) >= 2
"""

VERSION_MISMATCH_PAIRS_SQL = """
SELECT n.adsh, n.tag, p.stmt, n.version AS num_version, p.version AS pre_version, COUNT(*) AS pairs
FROM fs_num n JOIN fs_pre p ON n.adsh = p.adsh AND n.tag = p.tag
WHERE p.stmt IN ('BS', 'IS', 'CF') AND (n.version IS DISTINCT FROM p.version OR n.version IS NULL)
GROUP BY ALL
"""

UNPRESENTED_NUMBERS_SQL = """
SELECT * FROM fs_num n
WHERE NOT EXISTS (SELECT 1 FROM fs_pre p WHERE p.adsh = n.adsh AND p.tag = n.tag)
"""

ORPHAN_PRESENTATION_LINES_SQL = """
SELECT * FROM fs_pre p
WHERE NOT EXISTS (SELECT 1 FROM fs_num n WHERE p.adsh = n.adsh AND p.tag = n.tag)
"""
