"""Reading the stored base tables, and selecting one quarterly data set.

A data root holds one Parquet table per name (``<root>/<name>.parquet``, a
file or a folder of files).  The number, presentation and submission tables
carry ``src_year`` and ``src_quarter``, the quarterly data set that delivered
each row; when they are stored partitioned by those columns a quarter filter
prunes whole folders.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmart import session

BASE_TABLES = ("fs_num", "fs_pre", "fs_sub", "fs_tag", "fsds_archives",
               "filing_json", "index_pages")

# A quarterly data set is addressed as yyyyqN, q in any case and N from 1 to 4.
QUARTER_TEXT = re.compile(r"^(\d{4})[qQ]([1-4])$")


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of a data root."""
    return spark.read.parquet(table_location(root, name))


def read_stream_table(spark: SparkSession, root: str, name: str, **options) -> DataFrame:
    """A stored table read as a stream of newly arriving files.

    A table kept as one file is streamed from its folder with a file-name
    filter, because the streaming file source only watches folders.  Files
    are taken whatever their age: a backfill may keep old modification times.
    """
    location = table_location(root, name)
    schema = spark.read.parquet(location).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    for key, value in options.items():
        reader = reader.option(key, value)
    if session.is_file(spark, location):
        return (reader.option("pathGlobFilter", posixpath.basename(location))
                .parquet(posixpath.dirname(location)))
    return reader.parquet(location)


def parse_quarter(text: str) -> tuple[int, int]:
    """``'2023q4'`` -> ``(2023, 4)``; anything else is an error."""
    match = QUARTER_TEXT.match(text.strip()) if isinstance(text, str) else None
    if not match:
        raise ValueError(f"not a quarterly data set name (yyyyqN, N in 1..4): {text!r}")
    return int(match.group(1)), int(match.group(2))


def quarter_predicate(year: int, quarter: int) -> Column:
    return (F.col("src_year") == F.lit(int(year))) & (F.col("src_quarter") == F.lit(int(quarter)))


def scan_quarter(df: DataFrame, year_or_text, quarter: int | None = None) -> DataFrame:
    """Rows of one quarterly data set; the filter reaches the Parquet scan."""
    if quarter is None:
        year, quarter = parse_quarter(year_or_text)
    else:
        year = int(year_or_text)
        if not 1 <= int(quarter) <= 4:
            raise ValueError(f"quarter must be 1..4, got {quarter!r}")
    return df.where(quarter_predicate(year, quarter))


def scan_quarter_job(spark: SparkSession, root: str, quarter_text: str = "2023q4",
                     table: str = "fs_num") -> DataFrame:
    return scan_quarter(read_table(spark, root, table), quarter_text)


# Reference SQL (DuckDB) for the registered default quarter, 2023 Q4.
SCAN_QUARTER_SQL = "SELECT * FROM fs_num WHERE src_year = 2023 AND src_quarter = 4"
