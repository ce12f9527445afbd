"""Submission (filing) dimension: current rows, company history, amendments.

The current submission table keeps one row per filing: the latest delivery
wins, by (src_year, src_quarter), then the latest acceptance, then the
smallest name.  The choice is a minimum over a total order, computed with
``min_by`` so it aggregates partially on the map side; a filing delivered
very many times never has to sit in one task, and merging deliveries in any
order, one batch at a time, gives the same table.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingmart import session
from filingmart.sources import versions
from filingmart.sources.sinks import write_table
from filingmart.sources.tables import read_table


SUB_TABLE_COLUMNS = ["adsh", "cik", "name", "sic", "form", "period", "fy", "fp", "filed",
                     "accepted", "amends_adsh", "src_year", "src_quarter"]
_LONG_MAX = 9223372036854775807


def _delivery_rank(df: DataFrame):
    """Ascending sort key whose smallest value is the winning delivery."""
    cols = [c for c in df.columns]
    latest_quarter = -(F.col("src_year").cast("long") * 4 + F.col("src_quarter").cast("long"))
    latest_accepted = F.coalesce(-F.unix_micros(F.col("accepted")), F.lit(_LONG_MAX))
    tie_breakers = [F.col(c) for c in cols if c not in ("src_year", "src_quarter", "accepted", "name", "adsh")]
    # Rows equal in all of the above are ordered by their other columns,
    # non-NULL before NULL, so the pick never depends on arrival order.
    return F.struct(F.coalesce(latest_quarter, F.lit(_LONG_MAX)).alias("q"), latest_accepted.alias("a"),
                    F.col("name").isNull().alias("n0"), F.col("name").alias("n"),
                    *[F.struct(c.isNull(), c).alias(f"t{i}") for i, c in enumerate(tie_breakers)])


def current_submissions(deliveries: DataFrame) -> DataFrame:
    """One row per filing, the latest delivery winning; exact copies collapse."""
    cols = deliveries.columns
    picked = deliveries.where(F.col("adsh").isNotNull()).groupBy("adsh").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), _delivery_rank(deliveries)).alias("r"))
    return picked.select("r.*")


def merge_submissions(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge new deliveries into a current table: inserts and later deliveries only."""
    return current_submissions(current.unionByName(deliveries.select(*current.columns)))


def upsert_submissions(spark: SparkSession, deliveries: DataFrame, table: str) -> DataFrame:
    """Merge ``deliveries`` into the stored current table at ``table``.

    New filings are inserted, a filing is replaced only by a later delivery
    and nothing is deleted.  The merged rows become a new version of the table;
    a merge that another one overtakes starts again from the newer version.
    """
    def merge(before: versions.Version) -> versions.Version:
        merged = (merge_submissions(versions.read(spark, table, before.tables["current"]), deliveries) if before.number
                  else current_submissions(deliveries))
        return versions.Version(0, {"current": versions.write(merged, table, "current")})

    return versions.read(spark, table, versions.publish(spark, table, merge).tables["current"])


def upsert_submissions_job(spark: SparkSession, root: str) -> DataFrame:
    table = session.table_path(spark, root, "current_submissions")
    return upsert_submissions(spark, read_table(spark, root, "fs_sub"), table)


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_submissions(read_table(spark, root, "fs_sub"))


def company_name_history(current: DataFrame) -> DataFrame:
    """Periods during which each company filed under each (trimmed) name.

    Filings are ordered per company by filed, accepted, adsh; a period is a
    maximal run of consecutive filings with the same name.  The runs are
    found without putting a company in one task: the filings are
    range-partitioned on the global order, each range partition computes
    its previous-row names and running run counts with windows, and the
    partition boundaries are stitched with two tables of one row per range
    partition (small by construction, so they are broadcast).  A period's
    end is the start of the company's next run, found by an equi-join on
    the global run number.
    """
    spark = current.sparkSession
    order = ["cik", "filed", "accepted", "adsh"]
    trimmed = F.regexp_replace(F.col("name"), r"^\s+|\s+$", "")
    rows = current.where(F.col("cik").isNotNull()).select("cik", "filed", "accepted", "adsh", trimmed.alias("name"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = session.checkpoint(rows.repartitionByRange(parts, *order).withColumn("_p", F.spark_partition_id()))
    w = Window.partitionBy("_p").orderBy(*order)
    local = ranged.select("*", F.lag("cik").over(w).alias("_pc"), F.lag("name").over(w).alias("_pn"),
                          F.row_number().over(w).alias("_i"))
    # The last filing of the nearest earlier non-empty range partition.
    lasts = ranged.groupBy("_p").agg(F.max_by(F.struct("cik", "name"), F.struct(*order)).alias("_l"))
    edges = lasts.select("_p", F.lag("_l").over(Window.orderBy("_p")).alias("_e"))
    stitched = local.join(F.broadcast(edges), "_p", "left")
    prev_cik = F.when(F.col("_i") == 1, F.col("_e.cik")).otherwise(F.col("_pc"))
    prev_name = F.when(F.col("_i") == 1, F.col("_e.name")).otherwise(F.col("_pn"))
    starts = F.coalesce((prev_cik != F.col("cik")) | (prev_name != F.col("name")), F.lit(True))
    flagged = session.checkpoint(stitched.select("_p", *order, "name", starts.cast("long").alias("_s")))
    # Global run number: running count inside the range partition plus the
    # run starts of all earlier range partitions.
    offsets = flagged.groupBy("_p").agg(F.sum("_s").alias("_t")).select(
        "_p", F.coalesce(F.sum("_t").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0)).alias("_o"))
    run = F.col("_o") + F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = flagged.join(F.broadcast(offsets), "_p", "inner").select("cik", "filed", "accepted", "adsh", "name",
                                                                       run.alias("_run"))
    periods = numbered.groupBy("cik", "_run").agg(
        F.min_by("name", F.struct("filed", "accepted", "adsh")).alias("name"),
        F.min("filed").alias("valid_from"),
        F.count(F.lit(1)).alias("n_filings"))
    following = periods.select("cik", (F.col("_run") - 1).alias("_run"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["cik", "_run"], "left").select(
        "cik", "valid_from", "name", "valid_to", F.col("n_filings").cast("bigint").alias("n_filings"))


def company_name_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Company dimension with name history, written as a table."""
    history = company_name_history(_current(spark, root))
    return write_table(history, session.table_path(spark, root, "company_dimension"))


def latest_filing_per_company(current: DataFrame) -> DataFrame:
    """Each company's most recent filing and its number of filings."""
    order = F.struct("filed", "accepted", "adsh")
    latest = current.where(F.col("cik").isNotNull()).groupBy("cik").agg(
        F.max_by(F.struct("adsh", "name", "form", "filed", "accepted"), order).alias("r"),
        F.count_distinct("adsh").alias("n_filings"))
    return latest.select("cik", "r.adsh", "r.name", "r.form", "r.filed", "r.accepted",
                         F.col("n_filings").cast("bigint").alias("n_filings"))


def latest_filing_per_company_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_filing_per_company(_current(spark, root))


def late_delivered_filings(sub: DataFrame) -> DataFrame:
    """Deliveries made in a data set later than the calendar quarter of filing."""
    groups = sub.groupBy("adsh", "src_year", "src_quarter").agg(F.min("filed").alias("filed"))
    late = ((F.col("src_year") * 4 + F.col("src_quarter"))
            - (F.year("filed") * 4 + F.quarter("filed"))).cast("int")
    return groups.select("adsh", "src_year", "src_quarter", "filed", late.alias("quarters_late")) \
        .where(F.col("quarters_late") > 0)


def late_delivered_filings_job(spark: SparkSession, root: str) -> DataFrame:
    return late_delivered_filings(read_table(spark, root, "fs_sub"))


def industry_quarter_summary(current: DataFrame) -> DataFrame:
    """Distinct filings and companies per (sic, quarter), per sic and overall."""
    grouped = current.groupingSets(
        [["sic", "src_year", "src_quarter"], ["sic"], []], "sic", "src_year", "src_quarter"
    ).agg(F.count_distinct("adsh").alias("n_filings"), F.count_distinct("cik").alias("n_companies"),
          F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "quarter").when(F.col("_g") == 3, "sic").otherwise("all")
    return grouped.select(level.alias("level"), "sic", "src_year", "src_quarter",
                          F.col("n_filings").cast("bigint"), F.col("n_companies").cast("bigint"))


def industry_quarter_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return industry_quarter_summary(_current(spark, root))


def resolve_amendment_chains(current: DataFrame) -> DataFrame:
    """Follow amendment links to the original filing each amendment replaces.

    Pointer jumping: every filing holds a pointer (its parent, or itself when
    it amends nothing present) and the number of links behind it.  Each round
    is one distributed self-join that replaces a pointer by its target's
    pointer, so a chain of length d resolves in about log2(d) rounds.  A
    filing is resolved once its pointer is a root.  When a round resolves
    nothing new, every open filing leads into a cycle; those get the cycle's
    smallest ``adsh`` and a NULL depth.  Each round is checkpointed.
    """
    nodes = current.select("adsh", "amends_adsh").where(F.col("adsh").isNotNull())
    present = nodes.select(F.col("adsh").alias("_target"))
    links = (nodes.join(present, nodes["amends_adsh"] == present["_target"], "left")
             .select("adsh", F.col("_target").alias("parent")))
    links = session.checkpoint(links)
    state = session.checkpoint(links.select(
        "adsh", F.coalesce("parent", "adsh").alias("succ"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
        F.col("parent").isNull().alias("done")))
    open_count = state.where(~F.col("done")).count()
    while open_count:
        target = state.select(F.col("adsh").alias("_a"), F.col("succ").alias("_s"),
                              F.col("dist").alias("_d"), F.col("done").alias("_done"))
        state = session.checkpoint(state.join(target, F.col("succ") == F.col("_a"), "inner").select(
            "adsh", F.col("_s").alias("succ"), (F.col("dist") + F.col("_d")).alias("dist"),
            F.col("_done").alias("done")))
        still_open = state.where(~F.col("done")).count()
        if still_open == open_count:
            break
        open_count = still_open
    resolved = state.where(F.col("done")).select(
        "adsh", F.col("succ").alias("root_adsh"), F.col("dist").cast("int").alias("depth"))
    if open_count:
        cyclic = state.where(~F.col("done")).select("adsh")
        resolved = resolved.unionByName(_cycle_roots(cyclic, links))
    return resolved


def _cycle_roots(cyclic: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest adsh of the cycle each cyclic filing leads into."""
    edges = links.join(cyclic, "adsh", "inner").select("adsh", F.col("parent").alias("ptr"))
    edges = session.checkpoint(edges)
    n = edges.count()
    # P: 2^k-step pointer, M: smallest adsh among the 2^k filings from here.
    table = edges.select("adsh", F.col("ptr").alias("p"), F.col("adsh").alias("m"))
    steps = 1
    while steps < n:
        other = table.select(F.col("adsh").alias("_a"), F.col("p").alias("_p"), F.col("m").alias("_m"))
        table = session.checkpoint(table.join(other, F.col("p") == F.col("_a"), "inner").select(
            "adsh", F.col("_p").alias("p"), F.least("m", "_m").alias("m")))
        steps *= 2
    # After ``steps`` >= n moves every pointer is on its cycle; the window
    # from there covers the whole cycle.
    on_cycle = table.select(F.col("adsh").alias("_a"), F.col("m").alias("_m"))
    return table.join(on_cycle, F.col("p") == F.col("_a"), "inner").select(
        "adsh", F.col("_m").alias("root_adsh"), F.lit(None).cast("int").alias("depth"))


def resolve_amendment_chains_job(spark: SparkSession, root: str) -> DataFrame:
    return resolve_amendment_chains(_current(spark, root))


_CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY adsh ORDER BY src_year DESC, src_quarter DESC,
                               accepted DESC, name ASC, cik, sic, form, period, fy, fp, filed, amends_adsh) AS rn
  FROM fs_sub WHERE adsh IS NOT NULL) WHERE rn = 1
"""

UPSERT_SUBMISSIONS_SQL = _CURRENT_SQL

LATE_DELIVERED_FILINGS_SQL = """
SELECT adsh, src_year, src_quarter, filed,
       CAST((src_year * 4 + src_quarter) - (year(filed) * 4 + quarter(filed)) AS INTEGER) AS quarters_late
FROM (SELECT adsh, src_year, src_quarter, MIN(filed) AS filed FROM fs_sub GROUP BY ALL)
WHERE (src_year * 4 + src_quarter) - (year(filed) * 4 + quarter(filed)) > 0
"""

LATEST_FILING_PER_COMPANY_SQL = f"""
WITH c AS ({_CURRENT_SQL})
SELECT cik, arg_max(adsh, (filed, accepted, adsh)) AS adsh, arg_max(name, (filed, accepted, adsh)) AS name,
       arg_max(form, (filed, accepted, adsh)) AS form, arg_max(filed, (filed, accepted, adsh)) AS filed,
       arg_max(accepted, (filed, accepted, adsh)) AS accepted, CAST(COUNT(DISTINCT adsh) AS BIGINT) AS n_filings
FROM c WHERE cik IS NOT NULL GROUP BY cik
"""

INDUSTRY_QUARTER_SUMMARY_SQL = f"""
WITH c AS ({_CURRENT_SQL})
SELECT CASE GROUPING(sic, src_year, src_quarter) WHEN 0 THEN 'quarter' WHEN 3 THEN 'sic' ELSE 'all' END AS level,
       sic, src_year, src_quarter,
       CAST(COUNT(DISTINCT adsh) AS BIGINT) AS n_filings, CAST(COUNT(DISTINCT cik) AS BIGINT) AS n_companies
FROM c GROUP BY GROUPING SETS ((sic, src_year, src_quarter), (sic), ())
"""

COMPANY_NAME_HISTORY_SQL = f"""
WITH c AS ({_CURRENT_SQL}),
     t AS (SELECT cik, filed, accepted, adsh, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name FROM c
           WHERE cik IS NOT NULL),
     f AS (SELECT *, CASE WHEN lag(name) OVER w IS DISTINCT FROM name OR lag(name) OVER w IS NULL THEN 1 ELSE 0 END AS nw
           FROM t WINDOW w AS (PARTITION BY cik ORDER BY filed, accepted, adsh)),
     r AS (SELECT *, SUM(nw) OVER (PARTITION BY cik ORDER BY filed, accepted, adsh ROWS UNBOUNDED PRECEDING) AS run FROM f),
     p AS (SELECT cik, run, arg_min(name, (filed, accepted, adsh)) AS name, MIN(filed) AS valid_from,
                  COUNT(*) AS n_filings FROM r GROUP BY cik, run)
SELECT cik, valid_from, name, lead(valid_from) OVER (PARTITION BY cik ORDER BY run) AS valid_to,
       CAST(n_filings AS BIGINT) AS n_filings
FROM p
"""
