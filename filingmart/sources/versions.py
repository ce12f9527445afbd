"""Tables that change by whole versions.

A store is a folder of tables.  Every load writes its rows to folders of its own and
never touches a stored file.  It then publishes a new version: one small file that
says, for every table, which folders hold its rows.  That file is created in one
step and only if no other load took its number first; in that case the load
applies its change to the newer version and tries again.  So readers see all tables of
one version, loads running at the same time lose none of each other's rows, a load
that stops halfway changes nothing, and earlier versions stay readable.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingmart import session

#: Column of the load that wrote a row: the first folder below a table's own.
LOAD = "load_id"


@dataclass(frozen=True)
class StoredTable:
    """Folders with a table's rows, below the store, and its columns, those of the folder names last."""

    schema: T.StructType
    parts: tuple[str, ...] = ()

    def add(self, other: StoredTable) -> StoredTable:
        """Both tables' rows; columns that only one has are NULL in the other's."""
        known = {f.name.lower() for f in self.schema.fields}
        fields = self.schema.fields + [f for f in other.schema.fields if f.name.lower() not in known]
        folders = {name for part in self.parts + other.parts for name in folder_values(part)}
        return StoredTable(T.StructType(sorted(fields, key=lambda f: f.name in folders)), self.parts + other.parts)

    def without(self, **values: object) -> StoredTable:
        """The table without the folders of these values."""
        wanted = {name: str(value) for name, value in values.items()}
        return replace(self, parts=tuple(p for p in self.parts if not wanted.items() <= folder_values(p).items()))


@dataclass(frozen=True)
class Version:
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


def folder_values(part: str) -> dict[str, str]:
    """``num/load_id=a/src_year=2023`` -> ``{"load_id": "a", "src_year": "2023"}``."""
    return dict(step.split("=", 1) for step in part.split("/") if "=" in step)


def write(df: DataFrame, store: str, name: str, by: tuple[str, ...] = (), **options: str) -> StoredTable:
    """Write rows to a new folder of the store.  They belong to no version before one names them."""
    spark, top = df.sparkSession, f"{name}/{LOAD}={uuid.uuid4().hex}"
    writer = df.write.options(**options)
    writer = writer.partitionBy(*by) if by else writer
    writer.parquet(f"{store}/{top}")
    parts = [top]
    for column in by:
        parts = [f"{part}/{path.rstrip('/').rsplit('/', 1)[-1]}" for part in parts
                 for path in session.list_files(spark, f"{store}/{part}", f"{column}=")]
    return StoredTable(T.StructType(sorted(df.schema.fields, key=lambda f: f.name in by)), tuple(parts))


def read(spark: SparkSession, store: str, table: StoredTable, with_load: bool = False) -> DataFrame:
    """The rows of a stored table; ``with_load`` adds the load that wrote each."""
    fields = table.schema.fields + [T.StructField(LOAD, T.StringType())]
    by_top: dict[str, list[str]] = {}
    for part in table.parts:
        by_top.setdefault(part.split("/")[0], []).append(f"{store}/{part}")
    rows = [spark.read.schema(T.StructType(fields)).option("basePath", f"{store}/{top}").parquet(*paths)
            for top, paths in by_top.items()] or [spark.createDataFrame([], T.StructType(fields))]
    names = [F.col("`" + f.name.replace("`", "``") + "`") for f in (fields if with_load else table.schema.fields)]
    return reduce(DataFrame.unionByName, rows).select(*names)


def _file(store: str, number: int) -> str:
    return f"{store}/versions/{number:09d}.json"


def version(spark: SparkSession, store: str, number: int | None = None) -> Version:
    """A published version, by default the latest; number 0 is the empty store."""
    if number is None:
        folder = f"{store}/versions"
        known = session.list_files(spark, folder, "") if session.path_exists(spark, folder) else []
        number = max((int(found[1]) for found in (re.search(r"/(\d{9})\.json$", path) for path in known) if found), default=0)
    if number == 0:
        return Version()
    stored = json.loads(session.read_text(spark, _file(store, number)))
    return Version(number, {name: StoredTable(T.StructType.fromJson(t["schema"]), tuple(t["parts"]))
                            for name, t in stored["tables"].items()}, stored["notes"])


def publish(spark: SparkSession, store: str, change: Callable[[Version], Version]) -> Version:
    """Publish what ``change`` makes of the latest version; it runs again when another load comes first."""
    while True:
        before = version(spark, store)
        after = replace(change(before), number=before.number + 1)
        tables = {name: {"schema": t.schema.jsonValue(), "parts": t.parts} for name, t in after.tables.items()}
        if session.create_file(spark, _file(store, after.number), json.dumps({"tables": tables, "notes": after.notes})):
            return after


def publish_tables(spark: SparkSession, store: str, tables: dict[str, StoredTable], notes: dict | None = None) -> Version:
    """Publish a version in which ``tables`` replace those of the same names."""
    return publish(spark, store, lambda before: Version(0, before.tables | tables, before.notes | (notes or {})))


def table(spark: SparkSession, store: str, name: str, number: int | None = None) -> DataFrame:
    """A table as one version has it, by default the latest."""
    return read(spark, store, version(spark, store, number).tables[name])


# -- catalog --------------------------------------------------------------------

#: Table property that names the store and the table behind a catalog entry.
SOURCE = "filingmart.source"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register(spark: SparkSession, namespace: str, name: str, store: str, source: str) -> None:
    """Publish a store's table in the catalog; :func:`follow` keeps the entry up to date."""
    stored = version(spark, store).tables[source]
    by = [LOAD] + [f.name for f in stored.schema.fields if any(f.name in folder_values(p) for p in stored.parts)]
    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in stored.schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
    spark.sql(f"CREATE TABLE {namespace}.{name} ({columns}, {LOAD} string) USING parquet PARTITIONED BY ({', '.join(by)}) "
              f"LOCATION {_quoted(f'{store}/{source}')} TBLPROPERTIES ({_quoted(SOURCE)} = {_quoted(f'{store}#{source}')})")
    _set_parts(spark, f"{namespace}.{name}", store, stored)


def _set_parts(spark: SparkSession, entry: str, store: str, stored: StoredTable) -> None:
    """Make the catalog entry have just the stored table's folders as its partitions."""
    known = {frozenset(folder_values(r.partition).items()) for r in spark.sql(f"SHOW PARTITIONS {entry}").collect()}
    wanted = {frozenset(folder_values(part).items()): part for part in stored.parts}
    spec = lambda values: "PARTITION (" + ", ".join(f"{k} = {_quoted(v)}" for k, v in sorted(values)) + ")"
    new = [f"{spec(values)} LOCATION {_quoted(f'{store}/{part}')}" for values, part in wanted.items() if values not in known]
    if new:
        spark.sql(f"ALTER TABLE {entry} ADD IF NOT EXISTS {' '.join(new)}")
    if gone := [spec(values) for values in known - wanted.keys()]:
        spark.sql(f"ALTER TABLE {entry} DROP IF EXISTS {', '.join(gone)}")


def follow(spark: SparkSession, store: str, namespaces: tuple[str, ...]) -> None:
    """Show the latest version in all catalog entries that were registered from the store."""
    for namespace in filter(spark.catalog.databaseExists, namespaces):
        for entry in spark.sql(f"SHOW TABLES IN {namespace}").collect():
            name = f"{namespace}.{entry.tableName}"
            if entry.isTemporary or spark.catalog.getTable(name).tableType == "VIEW":
                continue
            source = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == SOURCE).collect()
            if source and source[0].value.rsplit("#", 1)[0] == store:
                stored = version(spark, store).tables[source[0].value.rsplit("#", 1)[1]]
                if len(stored.schema.fields) + 1 != len(spark.table(name).columns):
                    register(spark, namespace, entry.tableName, store, source[0].value.rsplit("#", 1)[1])
                else:
                    _set_parts(spark, name, store, stored)
                    spark.catalog.refreshTable(name)
