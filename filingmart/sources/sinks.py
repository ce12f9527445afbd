"""Writing results: full-replace tables, one-file CSV exports, JSON records."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingmart import session


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` in full and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(_stored_schema(df, partition_by)).parquet(path)


def _stored_schema(df: DataFrame, partition_by: list[str] | None) -> T.StructType:
    if not partition_by:
        return df.schema
    fields = [f for f in df.schema.fields if f.name not in partition_by]
    fields += [df.schema[name] for name in partition_by]
    return T.StructType(fields)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a session view over ``df``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, out_dir: str, now: _dt.datetime | None = None) -> str:
    """Write ``df`` as one CSV file ``query_results_<yyyyMMdd_HHmmss>.csv``.

    Every task writes its rows to a part, and the parts are joined in the order of
    the rows.  Where the file system can't join files, one task writes all rows.
    Fields holding a comma, a quote or a line break are quoted with inner quotes
    doubled; NULL is an empty field.  Returns the file's path.
    """
    spark = df.sparkSession
    stamp = (now or _dt.datetime.now()).strftime("%Y%m%d_%H%M%S")
    out_dir = out_dir.rstrip("/")
    staging = f"{out_dir}/_export_{uuid.uuid4().hex}"
    header = spark.range(1).select(*[F.lit(name).alias(str(i)) for i, name in enumerate(df.columns)])
    for name, rows in (("header", header.coalesce(1)), ("rows", df if session.can_join_files(spark, out_dir) else df.coalesce(1))):
        rows.write.options(**CSV_OPTIONS | {"header": "false"}).csv(f"{staging}/{name}")
    first = f"{staging}/rows/part-"  # sorts before the other parts
    session.rename(spark, session.list_files(spark, f"{staging}/header")[0], first)
    target = f"{out_dir}/query_results_{stamp}.csv"
    session.rename(spark, session.join_files(spark, session.list_files(spark, f"{staging}/rows")), target)
    session.delete_own(spark, staging)
    return target


def read_csv_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """An exported CSV file read back with every field as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
            .schema(schema).csv(path))


def to_records(df: DataFrame) -> DataFrame:
    """One JSON object per row mapping every column to its value, NULLs kept."""
    names = df.columns
    if len(set(names)) != len(names):
        seen, repeated = set(), []
        for name in names:
            if name in seen:
                repeated.append(name)
            seen.add(name)
        raise ValueError(f"result has repeated column names: {sorted(set(repeated))}")
    return df.select(F.to_json(F.struct(*[F.col(f"`{n}`") for n in names]),
                               {"ignoreNullFields": "false"}).alias("record"))
