"""Segments of a metric, such as regions or products, against the company's total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingmart import schemas
from filingmart.sources.tables import read_table

METRIC = ["adsh", "tag", "ddate", "qtrs", "uom"]


def segment_reconciliation(num: DataFrame) -> DataFrame:
    """For every metric and axis of a filing: the members' sum, the total and their difference.

    Only numbers of the whole group of companies count, those with a single
    ``axis=member`` piece as members and those without segments as totals.  Where a
    member or a total is reported with several values the greatest counts.  Totals
    travel with the members through the same aggregations, so no join is needed
    and NULL dates or units match each other.  Rows are dealt out by metric once.
    """
    pieces = F.filter(F.split("segments", ";", -1), lambda piece: piece != "")
    piece = F.when(F.size(pieces) == 1, F.split(pieces[0], "=", 2))
    counted = num.where("tag is not null and value is not null and coreg is null").select(
        *METRIC, "segments", "value", piece.alias("piece")).where("segments is null or size(piece) = 2")
    values = counted.repartition(*METRIC).groupBy(*METRIC, F.get("piece", F.lit(0)).alias("axis"), F.get("piece", F.lit(1)).alias("member")).agg(
        F.max("value").alias("value"))
    axes = values.groupBy(*METRIC, "axis").agg(
        F.count("member").alias("n_members"), F.sum("value").cast(schemas.TOTAL_TYPE).alias("members_value"))
    total = F.max(F.when(F.col("axis").isNull(), F.col("members_value"))).over(Window.partitionBy(*METRIC))
    return axes.withColumn("total_value", total.cast(schemas.VALUE_TYPE)).where("axis is not null").select(
        *METRIC, "axis", "n_members", "members_value", "total_value",
        (F.col("total_value") - F.col("members_value")).cast(schemas.TOTAL_TYPE).alias("difference"))


def segment_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return segment_reconciliation(read_table(spark, root, "fs_num"))


SEGMENT_RECONCILIATION_SQL = """
WITH n AS (SELECT adsh, tag, ddate, qtrs, uom, value, segments,
                  list_filter(string_split(segments, ';'), lambda x: x <> '') AS pieces
           FROM fs_num WHERE tag IS NOT NULL AND value IS NOT NULL AND coreg IS NULL),
     t AS (SELECT adsh, tag, ddate, qtrs, uom, MAX(value) AS total_value FROM n WHERE segments IS NULL GROUP BY ALL),
     m AS (SELECT adsh, tag, ddate, qtrs, uom, substr(pieces[1], 1, strpos(pieces[1], '=') - 1) AS axis,
                  substr(pieces[1], strpos(pieces[1], '=') + 1) AS member, MAX(value) AS value
           FROM n WHERE len(pieces) = 1 AND strpos(pieces[1], '=') > 0 GROUP BY ALL),
     a AS (SELECT adsh, tag, ddate, qtrs, uom, axis, COUNT(*) AS n_members, CAST(SUM(value) AS DECIMAL(38,4)) AS members_value
           FROM m GROUP BY ALL)
SELECT a.*, t.total_value, CAST(t.total_value - a.members_value AS DECIMAL(38,4)) AS difference
FROM a LEFT JOIN t ON a.adsh IS NOT DISTINCT FROM t.adsh AND a.tag = t.tag AND a.ddate IS NOT DISTINCT FROM t.ddate
                  AND a.qtrs IS NOT DISTINCT FROM t.qtrs AND a.uom IS NOT DISTINCT FROM t.uom
"""
