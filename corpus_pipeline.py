"""Turn a document corpus into packed training sequences.

The stages run in order, each on all documents that the one before kept:
quality rules, line dedup, near-duplicate removal, mixing of sources, packing.
Every stage takes ``(spark, docs, data_root)``; all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmart.llm import cleaning, lines, mixing, packing, simhash
from filingmart.llm.common import read, stored


def _with_text(rows: DataFrame, columns: list[str], text: str) -> DataFrame:
    """The documents in ``doc`` with a new text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return rows.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Remove lines that break quality rules, and documents that fail or lose too much."""
    return _with_text(cleaning.apply_quality_rules(docs).where("kept"), docs.columns, "clean_text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Remove lines that an earlier document or line has; documents without any other line go."""
    found = lines.repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & ~F.col("kept_text").rlike(r"[^\x20\x09-\x0D]")
    return _with_text(found.where(~F.coalesce(emptied, F.lit(False))), docs.columns, "kept_text")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id.

    Rows are told apart by their place in the stored files: documents without an id
    count as any other, and of rows that repeat an id one is kept if they are alike.
    """
    try:
        placed = docs.select("*", "_metadata.file_name", "_metadata.row_index")
    except AnalysisException:  # not read from files yet
        docs = stored(docs)
        placed = docs.select("*", "_metadata.file_name", "_metadata.row_index")
    rows = placed.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
                                  F.col("file_name").alias("kept_file"), F.col("row_index").alias("kept_row")).alias("doc_id"), "text")
    groups = simhash.near_duplicates(rows, shingle=3, max_distance=2)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id.kept_file", "doc_id.kept_row")
    return placed.join(kept, (F.col("file_name") == F.col("kept_file")) & (F.col("row_index") == F.col("kept_row")), "left_semi") \
        .select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Repeat and sample documents so that sources meet their target shares; a document may appear twice."""
    sized = mixing.sized_documents(docs, read(spark, data_root, "labels"))
    times = mixing.mix(sized, mixing.cyclic_targets(sized)).groupBy("doc_id").agg(F.max("times").alias("times"))
    taken = docs.join(times.where("times > 0").withColumnRenamed("doc_id", "taken_id"), F.col("doc_id").eqNullSafe(F.col("taken_id")))
    repeated = F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("number of the copy")
    return taken.select(*docs.columns, repeated).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 4,096 tokens."""
    return packing.pack(docs, packing.default_tokenizer(), capacity=4096, end_id=1)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_root: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written before the next one reads it."""
    docs = read(spark, data_root, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_root))
    return STAGES[-1][1](spark, docs, data_root)
