"""The streaming jobs: ingest, current submissions, counts, totals, flags, links."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmart import schemas, session
from filingmart.operators.quality import check_relationship
from filingmart.operators.submissions import current_submissions
from filingmart.plans import warehouse
from filingmart.sources import archives as archive_source
from filingmart.sources import json_docs, versions
from filingmart.sources.links import extract_dataset_links
from filingmart.sources.tables import read_stream_table, read_table
from filingmart.streaming.common import append_to_files, run_until_caught_up, stream_root

HOUR_SECONDS = 3600


# -- archives ---------------------------------------------------------------

def each_batch_once(spark: SparkSession, arriving: DataFrame, store: str, load: Callable[[DataFrame, dict], object]) -> None:
    """Load all micro-batches of a stream into a store, each exactly once.

    ``load`` publishes a batch together with the notes it is given, which hold the
    batch's number.  When a stop falls between that and the stream's own commit, the
    batch comes again after the restart and is recognised by its number.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        if versions.version(spark, store).notes.get("batch", -1) < batch_id:
            load(batch, {"batch": batch_id})

    run_until_caught_up(arriving.writeStream.foreachBatch(step), f"{store}/_checkpoint")


def incremental_archive_ingest(spark: SparkSession, archives_stream: DataFrame, store: str) -> DataFrame:
    """Load newly arriving archives exactly once into a store's typed, quarter-partitioned tables.

    Each micro-batch is unpacked once and adds to the tables of a whole load: the members
    as text and typed, with the columns that only some archives have, the rejected lines,
    the audit, and the archives left out with their reasons.  Returns the number table.
    """
    each_batch_once(spark, archives_stream, store, lambda batch, notes: archive_source.load_archives(
        spark, batch, store, add=True, notes=notes))
    version = versions.version(spark, store)
    if not version.number:
        return spark.createDataFrame([], schemas.with_quarter(schemas.NUM))
    return archive_source.loaded_table(spark, store, version, "num.txt")


def incremental_archive_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    stream = read_stream_table(spark, root, "fsds_archives", maxFilesPerTrigger=1)
    return incremental_archive_ingest(spark, stream, stream_root(spark, root, "archive_ingest"))


def continuous_refresh(spark: SparkSession, archives_stream: DataFrame, store: str) -> DataFrame:
    """Keep tables and statement facts up to date as archives arrive, each archive exactly once.

    Each micro-batch's tables and the facts it adds are published together.  Returns
    what every filing has in the tables (:func:`filingmart.plans.warehouse.filing_holdings`).
    """
    each_batch_once(spark, archives_stream, store, lambda batch, notes: warehouse.add_archives(spark, batch, store, notes))
    return warehouse.filing_holdings(spark, store)


def continuous_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    stream = read_stream_table(spark, root, "fsds_archives", maxFilesPerTrigger=1)
    return continuous_refresh(spark, stream, stream_root(spark, root, "continuous_refresh"))


# -- filing documents ---------------------------------------------------------

def sync_filing_documents(spark: SparkSession, documents: DataFrame, store: str, order: tuple[str, ...]) -> DataFrame:
    """Keep number rows in step with arriving JSON documents (``doc_path``, ``body``).

    Of all documents that arrive for a path, in any order, the one greatest in ``order``
    is current.  Returns the number rows of the current documents.
    """
    each_batch_once(spark, documents, store, lambda batch, notes: json_docs.merge_documents(
        batch, store, json_docs.load_filing_json, order, notes))
    return json_docs.document_rows(spark, store).select("doc_path", "adsh", *json_docs.NUMBER_FIELDS)


# -- current submissions ------------------------------------------------------

_NUMBERED = re.compile(r"=(\d+)$")
# Deltas kept before they are folded into a new base snapshot.
COMPACT_EVERY = 8


def _complete_folders(spark: SparkSession, folder: str, prefix: str) -> list[tuple[int, str]]:
    """(number, path) of the sub-folders ``<prefix><number>`` that finished writing."""
    if not session.path_exists(spark, folder):
        return []
    found = []
    for path in session.list_files(spark, folder, prefix=prefix):
        match = _NUMBERED.search(path.rstrip("/"))
        if match and session.path_exists(spark, path + "/_SUCCESS"):
            found.append((int(match.group(1)), path))
    return sorted(found)


def read_current_table(spark: SparkSession, table: str, schema) -> DataFrame:
    """The current submission table: latest base snapshot folded with newer deltas.

    The fold is the same latest-delivery-wins pick used everywhere, an
    aggregation that combines partially on the map side.
    """
    bases = _complete_folders(spark, f"{table}/base", "version=")
    base_id, base_path = bases[-1] if bases else (-1, None)
    deltas = [p for n, p in _complete_folders(spark, f"{table}/delta", "batch=") if n > base_id]
    paths = ([base_path] if base_path else []) + deltas
    if not paths:
        return spark.createDataFrame([], schema)
    return current_submissions(spark.read.schema(schema).parquet(*paths))


def stream_current_submissions(spark: SparkSession, deliveries: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Merge each micro-batch of deliveries into the current submission table.

    Merge-on-read: a micro-batch writes only its own winners per filing as a
    delta ``delta/batch=<id>`` (a replay rewrites the same folder), so a
    batch costs in proportion to its size, not to the table.  Every
    ``COMPACT_EVERY`` batches the base snapshot and newer deltas are folded
    into a new base ``base/version=<id>``; readers take the newest complete
    base and the deltas after it.  The pick keeps the latest delivery per
    filing, so replays, compaction and any arrival order give the same table.
    """
    schema = deliveries.schema

    def merge(batch: DataFrame, batch_id: int) -> None:
        current_submissions(batch.select(*schema.fieldNames())) \
            .write.mode("overwrite").parquet(f"{table}/delta/batch={batch_id:012d}")
        bases = _complete_folders(spark, f"{table}/base", "version=")
        base_id = bases[-1][0] if bases else -1
        pending = [n for n, _ in _complete_folders(spark, f"{table}/delta", "batch=") if n > base_id]
        if len(pending) >= COMPACT_EVERY:
            folded = session.checkpoint(read_current_table(spark, table, schema))
            folded.write.mode("overwrite").parquet(f"{table}/base/version={batch_id:012d}")

    run_until_caught_up(deliveries.writeStream.foreachBatch(merge), checkpoint)
    return read_current_table(spark, table, schema)


def stream_current_submissions_job(spark: SparkSession, root: str) -> DataFrame:
    base = stream_root(spark, root, "current_submissions")
    stream = read_stream_table(spark, root, "fs_sub")
    return stream_current_submissions(spark, stream, f"{base}/table", f"{base}/_checkpoint")


# -- acceptance counts ----------------------------------------------------------

def stream_acceptance_counts(spark: SparkSession, deliveries: DataFrame, out: str) -> DataFrame:
    """Filings accepted per hour and form, late rows included.

    Each micro-batch writes its partial counts per (hour, form, filing) under
    its batch id (overwritten on replay); the result folds all partials, so
    no watermark ever drops a late row and nothing is counted twice.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("accepted") / HOUR_SECONDS) * HOUR_SECONDS)

    def write_partial(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.col("accepted").isNotNull())
         .groupBy(hour.alias("window_start"), "form", "adsh").agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(f"{out}/partials/batch={batch_id}"))

    run_until_caught_up(deliveries.writeStream.foreachBatch(write_partial), f"{out}/_checkpoint")
    if not session.path_exists(spark, f"{out}/partials"):
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, form string, "
                                         "n_rows bigint, n_filings bigint")
    partials = spark.read.parquet(f"{out}/partials")
    folded = partials.groupBy("window_start", "form").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count_distinct("adsh").cast("bigint").alias("n_filings"))
    return folded.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                         "form", "n_rows", "n_filings")


def stream_acceptance_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_acceptance_counts(spark, read_stream_table(spark, root, "fs_sub"),
                                    stream_root(spark, root, "acceptance_counts"))


# -- running value totals ----------------------------------------------------------

def stream_quarter_value_totals(spark: SparkSession, numbers: DataFrame, out: str) -> DataFrame:
    """Running totals per (quarter, unit) kept in Spark's streaming state.

    The aggregation state lives in the checkpoint; each micro-batch's
    complete result is published as the new version of the totals table.
    """
    totals = numbers.groupBy("src_year", "src_quarter", "uom").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null_values"),
        F.sum("value").cast(schemas.TOTAL_TYPE).alias("sum_value"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        versions.publish_tables(spark, out, {"totals": versions.write(batch, out, "totals")})

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish)
    run_until_caught_up(writer, f"{out}/_checkpoint")
    return versions.table(spark, out, "totals").select(
        "src_year", "src_quarter", "uom", F.col("n_rows").cast("bigint"),
        F.col("n_null_values").cast("bigint"), "sum_value")


def stream_quarter_value_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_quarter_value_totals(spark, read_stream_table(spark, root, "fs_num"),
                                       stream_root(spark, root, "quarter_value_totals"))


# -- orphan numbers --------------------------------------------------------------

def stream_orphan_numbers(spark: SparkSession, numbers: DataFrame, sub: DataFrame, out: str) -> DataFrame:
    """Flag arriving number rows whose filing is not in the submission table.

    Each micro-batch runs the relationship check, which first reduces the
    batch to one row per filing with its count (so a filing with very many
    rows is not one task), and writes the flagged rows under its batch id;
    a replay rewrites the same folder.  Only completed batch folders are read.
    """
    def flag(batch: DataFrame, batch_id: int) -> None:
        check_relationship(batch.select("adsh"), sub, "adsh") \
            .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id:012d}")

    run_until_caught_up(numbers.writeStream.foreachBatch(flag), f"{out}/_checkpoint")
    done = [p for _, p in _complete_folders(spark, f"{out}/quarantine", "batch=")]
    if not done:
        return spark.createDataFrame([], "adsh string")
    return spark.read.schema("adsh string").parquet(*done)


def stream_orphan_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_orphan_numbers(spark, read_stream_table(spark, root, "fs_num"),
                                 read_table(spark, root, "fs_sub"), stream_root(spark, root, "orphan_numbers"))


# -- dataset links -----------------------------------------------------------------

def stream_dataset_links(spark: SparkSession, pages: DataFrame, out: str) -> DataFrame:
    append_to_files(extract_dataset_links(pages), f"{out}/links", f"{out}/_checkpoint")
    return spark.read.schema("page_id bigint, link string, year int, quarter int").parquet(f"{out}/links")


def stream_dataset_links_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_dataset_links(spark, read_stream_table(spark, root, "index_pages"),
                                stream_root(spark, root, "dataset_links"))


# Reference SQL (DuckDB) for the final state of the aggregating streams.
QUARTER_VALUE_TOTALS_SQL = """
SELECT src_year, src_quarter, uom, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE value IS NULL) AS n_null_values,
       CAST(SUM(value) AS DECIMAL(38,4)) AS sum_value
FROM fs_num GROUP BY ALL
"""

ACCEPTANCE_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, accepted) AS window_start,
       time_bucket(INTERVAL 1 HOUR, accepted) + INTERVAL 1 HOUR AS window_end,
       form, COUNT(*) AS n_rows, COUNT(DISTINCT adsh) AS n_filings
FROM fs_sub WHERE accepted IS NOT NULL GROUP BY ALL
"""
