"""Quarterly data-set archives: unpack, bind by header, type, reject, load.

An archive row holds one ZIP file (``content``) with the tab-separated
members ``sub.txt``, ``num.txt``, ``pre.txt`` and ``tag.txt``.  ZIP files do
not split, so unpacking is one Python task per archive (``mapInArrow``).  It
reads each archive once and hands on blocks of text cut at line ends, without
looking at single lines.  Everything after that is JVM-side: blocks are split
into lines, fields at TAB and bound to columns by the member's header line,
typed with strict parsers, and rows whose non-empty typed fields do not parse
are quarantined with the failing field names.

Every block carries its member's header, so binding needs no join back to a
header table and works across both number layouts (nine columns up to 2023 Q3,
ten with ``segments`` from 2023 Q4) and any extra columns.
"""

from __future__ import annotations

import logging
import sys
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingmart import schemas, session
from filingmart.functions.expressions import parser_for
from filingmart.sources import versions
from filingmart.sources.sinks import write_table
from filingmart.sources.tables import read_table

log = logging.getLogger(__name__)

# The unpack function runs in executors' Python workers; ship it by value so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCKS_SCHEMA = T.StructType([
    T.StructField("archive_path", T.StringType()),
    T.StructField("src_year", T.IntegerType()),
    T.StructField("src_quarter", T.IntegerType()),
    T.StructField("member", T.StringType()),
    T.StructField("first_line", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("header", T.StringType()),
])

QUARTER = ("src_year", "src_quarter")
NAMESPACES = ("raw_staging", "fact_table_staging")

# Bytes of a member read at a time; a block ends with the last line end in them.
BLOCK_BYTES = 1 << 20
# Small row groups of landed blocks: those of other members are skipped when one is read.
LANDING_OPTIONS = {"parquet.block.size": str(32 << 20), "parquet.block.size.row.check.min": "8"}
# Table writes of one load submitted at the same time.
WRITE_THREADS = 4


def _unpack(batches):
    """Executor side: archive rows -> blocks of lines, member names and a verdict per archive.

    Every stored member gives a row with ``first_line`` 0 and its name as stored in
    ``text``, and each of the four data members its lines in blocks, from
    ``first_line`` 1.  Every archive ends with a row with ``first_line`` -1: its ``text``
    is NULL when the archive can be loaded, and otherwise says what is wrong.  The end of
    a member checks its sum, so damage may show after its blocks were handed on; only the
    verdict counts.  Damage of other members does no harm.  Bytes decode as UTF-8 with
    invalid sequences replaced, and a CR before a line end is dropped.
    """
    import io
    import zipfile
    import zlib

    import pyarrow as pa

    wanted = ("sub.txt", "num.txt", "pre.txt", "tag.txt")
    out_schema = pa.schema([("archive_path", pa.string()), ("src_year", pa.int32()), ("src_quarter", pa.int32()),
                            ("member", pa.string()), ("first_line", pa.int64()), ("text", pa.string()), ("header", pa.string())])

    def pieces(stream):
        """Whole lines of a stream, about a block at a time, without the last line's end."""
        rest = []
        while chunk := stream.read(BLOCK_BYTES):
            cut = chunk.rfind(b"\n")
            if cut < 0:
                rest.append(chunk)
                continue
            yield b"".join([*rest, chunk[:cut]])
            rest = [chunk[cut + 1:]] if cut + 1 < len(chunk) else []
        if rest:
            yield b"".join(rest)

    def rows_of(blob):
        if blob is None:
            yield None, -1, "the archive has no content", None
            return
        tested = "archive"
        try:
            archive, members = zipfile.ZipFile(io.BytesIO(blob)), {}
            for info in archive.infolist():
                if not info.is_dir():
                    members.setdefault(info.filename.lower(), info)
                    yield info.filename.lower(), 0, info.filename, None
            for tested in filter(members.get, wanted):
                line, header = 1, None
                with archive.open(members[tested]) as stream:
                    for piece in pieces(stream):
                        text = piece.replace(b"\r\n", b"\n").removesuffix(b"\r").decode("utf-8", errors="replace")
                        header = text.split("\n", 1)[0] if header is None else header
                        yield tested, line, text, header
                        line += piece.count(b"\n") + 1
            lacking = [member for member in wanted if member not in members]
            yield None, -1, f"{', '.join(lacking)} missing" if lacking else None, None
        except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, ValueError) as error:
            yield None, -1, f"{tested} is not readable: {error}", None

    for batch in batches:
        for i in range(batch.num_rows):
            origin = [batch.column(name)[i].as_py() for name in ("archive_path", "src_year", "src_quarter")]
            for row in rows_of(batch.column("content")[i].as_py()):
                yield pa.RecordBatch.from_pylist([dict(zip(out_schema.names, (*origin, *row)))], schema=out_schema)


def _spread(archives: DataFrame) -> DataFrame:
    """One archive per task where possible: archives are large and unsplittable."""
    spark = archives.sparkSession
    return archives.repartition(spark.sparkContext.defaultParallelism, "archive_path")


def unpacked(archives: DataFrame) -> DataFrame:
    """Blocks of lines, member names and a verdict for every archive (one Python pass)."""
    return _spread(archives.select("archive_path", "src_year", "src_quarter", "content")) \
        .mapInArrow(_unpack, BLOCKS_SCHEMA)


def complete_lines(blocks: DataFrame) -> DataFrame:
    """The member lines of readable archives holding all four data members, with each member's header.

    ``blocks`` are read twice, so they should be stored.  The paths of the archives to
    load, one for each ZIP file, are broadcast instead of shuffling the text.
    """
    loaded = blocks.where((F.col("first_line") == -1) & F.col("text").isNull()).select("archive_path")
    text = blocks.where(F.col("first_line") >= 1).join(F.broadcast(loaded), "archive_path", "left_semi")
    return text.select("archive_path", "src_year", "src_quarter", "member", "first_line", "header",
                       F.posexplode(F.split("text", "\n")).alias("_at", "line")) \
        .select("archive_path", "src_year", "src_quarter", "member", (F.col("first_line") + F.col("_at")).alias("line_no"),
                "line", "header")


def archive_lines(archives: DataFrame) -> DataFrame:
    """Every line of the four data members, with the member's header line.

    The archives are unpacked at once into checkpointed blocks.  Those lacking one of the
    four members contribute nothing (see :func:`archive_member_audit` for the report
    naming them).
    """
    return complete_lines(session.checkpoint(unpacked(archives)))


def unpack_archive_members(archives: DataFrame) -> DataFrame:
    return archive_lines(archives).select("archive_path", "src_year", "src_quarter", "member", "line_no", "line")


def _filled_lines(text: Column) -> Column:
    """Lines of a block that are not empty."""
    return F.size(F.filter(F.split(text, "\n"), lambda line: line != ""))


def member_audit(blocks: DataFrame) -> DataFrame:
    """Per archive: members present, missing and extra, layout, line counts.

    A JVM aggregation over the unpacked rows: their names tell the members,
    headers give the layout, data lines are counted per block.  An archive that
    cannot be opened has no members.
    """
    wanted = F.array(*[F.lit(m) for m in sorted(schemas.DATA_MEMBERS)])
    listed = F.col("first_line") == 0
    is_data = F.col("member").isin(schemas.DATA_MEMBERS)
    has_header = (F.col("first_line") == 1) & (F.col("header") != "")
    data_lines = F.when(F.col("first_line") >= 1, _filled_lines(F.col("text")) - has_header.cast("int"))
    per = blocks.groupBy("archive_path", "src_year", "src_quarter").agg(
        F.array_sort(F.collect_set(F.when(listed & is_data, F.col("member")))).alias("present"),
        F.array_sort(F.collect_set(F.when(listed & ~is_data, F.col("text")))).alias("extra"),
        F.max(F.when((F.col("member") == "num.txt") & (F.col("first_line") == 1), F.col("header"))).alias("_h"),
        *[F.coalesce(F.sum(F.when(F.col("member") == m, data_lines)), F.lit(0)).alias(f"_{m[:3]}")
          for m in ("num.txt", "pre.txt", "sub.txt")])
    fields = F.split(F.coalesce(F.col("_h"), F.lit("")), "\t", -1)
    has = lambda m: F.array_contains(F.col("present"), F.lit(m))
    layout = (F.when(~has("num.txt"), F.lit(None).cast("string"))
              .when((F.size(fields) == 9) & ~F.array_contains(fields, "segments"), F.lit("nine"))
              .when((F.size(fields) == 10) & F.array_contains(fields, "segments"), F.lit("ten"))
              .otherwise(F.lit("other")))
    return per.select(
        "archive_path", "src_year", "src_quarter", "present",
        F.array_sort(F.array_except(wanted, F.col("present"))).alias("missing"), "extra",
        layout.alias("num_layout"),
        *[F.when(has(m), F.col(f"_{m[:3]}")).cast("bigint").alias(f"{m[:3]}_lines")
          for m in ("num.txt", "pre.txt", "sub.txt")])


def archive_member_audit(archives: DataFrame) -> DataFrame:
    """Per archive: members present, missing and extra, number layout, line counts."""
    return member_audit(unpacked(archives))


def left_out_archives(blocks: DataFrame) -> DataFrame:
    """``(archive_path, reason)`` of archives that lack a data member or cannot be read; all others load."""
    return blocks.where((F.col("first_line") == -1) & F.col("text").isNotNull()).select(
        "archive_path", F.col("text").alias("reason"))


def report_missing_members(audit: DataFrame) -> list[tuple[str, str]]:
    """Log, and return, every (archive, member) pair that is missing.

    The audit has one row per archive, so only the few incomplete ones reach
    the driver.
    """
    missing = audit.where(F.size("missing") > 0).select("archive_path", F.explode("missing").alias("member"))
    pairs = [(r.archive_path, r.member) for r in missing.collect()]
    for path, member in pairs:
        log.warning("archive %s lacks member %s; it is not loaded", path, member)
    return pairs


def bind_fields(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Data lines of one member as text columns bound by the header's names.

    A column missing from the header is NULL; missing trailing fields are
    NULL, surplus fields are dropped and empty fields are NULL.  Quotes and
    ``\\N`` are ordinary text.  The line's own bookkeeping is kept under
    ``_archive_path``, ``_member``, ``_line_no``, ``_line`` and ``_header``
    so it never clashes with a member column (``pre.txt`` has a ``line``).
    """
    # Each line and header is split once.  The split arrays are produced by a
    # generator, which later projections and filters reference as columns
    # instead of re-deriving them inside every bound and typed expression.
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        F.col("archive_path").alias("_archive_path"), F.col("member").alias("_member"),
        F.col("line_no").alias("_line_no"), F.col("line").alias("_line"), F.col("header").alias("_header"),
        "src_year", "src_quarter",
        F.inline(F.array(F.struct(F.split(F.col("line"), "\t", -1).alias("_fields"),
                                  F.split(F.col("header"), "\t", -1).alias("_names"),
                                  F.split(F.lower("header"), "\t", -1).alias("_lower_names")))))
    fields, names = F.col("_fields"), F.col("_names")
    bound = []
    for c in columns:
        exact = F.array_position(names, F.lit(c))
        pos = F.when(exact > 0, exact).otherwise(F.array_position(F.col("_lower_names"), F.lit(c.lower())))
        value = F.when((pos > 0) & (pos <= F.size(fields)), F.element_at(fields, pos.cast("int")))
        bound.append(F.nullif(value, F.lit("")).alias(c))
    return data.select("_archive_path", "_member", "_line_no", "_line", "_header", "_names",
                       "src_year", "src_quarter", *bound)


def read_tsv_tolerant(lines: DataFrame, member: str = "num.txt") -> DataFrame:
    """Every data line of a member as text columns bound by header name."""
    columns = schemas.MEMBER_SCHEMAS[member].fieldNames()
    return bind_fields(lines.where(F.col("member") == member), columns) \
        .select(F.col("_archive_path").alias("archive_path"), F.col("_line_no").alias("line_no"), *columns)


def extra_columns(lines: DataFrame, member: str) -> list[str]:
    """Header names of a member beyond its typed schema, in first-seen order.

    Names are compared ignoring case, as tables do: of two that differ only in
    case the first one counts.
    Only the distinct header lines (a handful of layouts) reach the driver.
    """
    return extra_names(member, [r.header for r in lines.where((F.col("member") == member) & (F.col("line_no") == 1))
                                .select("header").distinct().collect()])


def extra_names(member: str, headers: list[str]) -> list[str]:
    known = {name.lower() for name in (*schemas.MEMBER_SCHEMAS[member].fieldNames(), "src_year", "src_quarter",
                                       "archive_path", "line_no")} - {""}
    extras: list[str] = []
    for header in sorted(headers):
        for name in header.split("\t"):
            if name and name.lower() not in known:
                known.add(name.lower())
                extras.append(name)
    return extras


def _column(name: str) -> Column:
    """A column by its exact name, which may hold dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def conform(lines: DataFrame, member: str, extras: list[str] | None = None) -> DataFrame:
    """Typed rows of a member, ``_rejected`` and ``_reason`` (failed fields, NULL when good).

    Typed fields parse strictly (decimal number, integer, yyyyMMdd date,
    UTC timestamp); a non-empty field that does not parse is a failure.
    Failed names are listed in the order of the line's header.
    """
    schema = schemas.MEMBER_SCHEMAS[member]
    extras = extras or []
    bound = bind_fields(lines.where(F.col("member") == member), schema.fieldNames() + extras)
    header_names = F.col("_names")
    typed, failures, checks = [], [], []
    for field in schema.fields:
        text = F.col(field.name)
        parse = parser_for(field.dataType)
        if parse is None:
            typed.append(text.alias(field.name))
            continue
        value = parse(text)
        typed.append(value.cast(field.dataType).alias(field.name))
        bad = text.isNotNull() & value.isNull()
        checks.append(bad)
        failures.append(F.when(bad, F.struct(F.array_position(header_names, F.lit(field.name)).alias("p"),
                                             F.lit(field.name).alias("n"))))
    # A plain flag decides good or rejected; the reason text is only built
    # where it is used (and pruned from plans that only keep good rows).
    any_bad = F.lit(False)
    for bad in checks:
        any_bad = any_bad | bad
    failed = F.array_sort(F.array_compact(F.array(*failures))) if failures else F.array()
    reason = F.when(any_bad, F.array_join(F.transform(failed, lambda s: s["n"]), ","))
    out = [F.col("_archive_path"), F.col("_member"), F.col("_line_no"), F.col("_line"), *typed,
           *[_column(e).alias(e) for e in extras], F.col("src_year"), F.col("src_quarter"),
           any_bad.alias("_rejected"), reason.alias("_reason")]
    # Emitting the typed row through a generator keeps the parsers from being
    # evaluated again by the filters that split good rows from rejects.
    return bound.select(F.inline(F.array(F.struct(*out))))


def typed_rows(lines: DataFrame, member: str, extras: list[str] | None = None) -> DataFrame:
    schema = schemas.MEMBER_SCHEMAS[member]
    return conform(lines, member, extras).where(~F.col("_rejected")) \
        .select(*schema.fieldNames(), *map(_column, extras or []), "src_year", "src_quarter")


def load_rejects(lines: DataFrame) -> DataFrame:
    """Every data line a typed load rejects, with the failed field names."""
    return conform_rejects_with_quarter(lines).drop("src_year", "src_quarter")


def stage_archives(archives: DataFrame, store: str) -> dict[str, versions.StoredTable]:
    """Unpack archives into new folders of a store; nothing is published yet.

    The blocks of text are written first, which cuts the Python step out of the
    lineage.  From them come the member audit, the archives left out with their reasons,
    the four members as text (``raw_*``) and typed, and the rejected lines, all but the
    reports in a folder for each quarter.
    """
    spark = archives.sparkSession
    landed = versions.write(unpacked(archives), store, "landing", **LANDING_OPTIONS)
    blocks = versions.read(spark, store, landed)
    lines = complete_lines(blocks)
    writes: list[tuple[str, DataFrame, tuple[str, ...]]] = [
        ("audit", member_audit(blocks), ()), ("left_out", left_out_archives(blocks), ()),
        ("rejects", conform_rejects_with_quarter(lines), QUARTER)]
    headers = blocks.where("first_line = 1").select("member", "header").distinct().collect()
    for member in schemas.DATA_MEMBERS:
        name = schemas.MEMBER_TABLES[member]
        extras = extra_names(member, [r.header for r in headers if r.member == member])
        raw = bind_fields(lines.where(F.col("member") == member), schemas.MEMBER_SCHEMAS[member].fieldNames() + extras)
        writes.append((f"raw_{name}", raw.select(
            F.col("_archive_path").alias("archive_path"), F.col("_line_no").alias("line_no"),
            *[_column(c) for c in raw.columns if not c.startswith("_")]), QUARTER))
        writes.append((name, typed_rows(lines, member, extras), QUARTER))

    # The writes only read the landed blocks and are independent, so they are
    # submitted together and the cluster runs their tasks side by side.
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        tables = dict(zip((name for name, *_ in writes), pool.map(lambda w: versions.write(w[1], store, w[0], w[2]), writes)))
    report_missing_members(versions.read(spark, store, tables["audit"]))
    log_member_counts(lines, versions.read(spark, store, tables["rejects"]))
    return tables | {"landing": landed}


def load_archives(spark: SparkSession, archives: DataFrame, store: str, quarter: tuple[int, int] | None = None,
                  add: bool = False, notes: dict | None = None) -> versions.Version:
    """Load archives and publish the result as a new version of the store.

    By default the archives replace all that was loaded.  With ``quarter`` only that
    quarter's archives are read and only its rows replaced, even when it has no archives;
    with ``add`` they come beside what is there.  Catalog entries of the store show
    the new version at once.
    """
    if quarter is not None:
        archives = archives.where((F.col("src_year") == quarter[0]) & (F.col("src_quarter") == quarter[1]))
    staged = stage_archives(archives, store)

    def change(before: versions.Version) -> versions.Version:
        tables = staged
        if quarter is not None or add:
            kept = before.tables if add else {name: t.without(src_year=quarter[0], src_quarter=quarter[1])
                                              for name, t in before.tables.items()}
            tables = {name: kept[name].add(t) if name in kept else t for name, t in staged.items()}
        return versions.Version(0, before.tables | tables, before.notes | (notes or {}))

    published = versions.publish(spark, store, change)
    versions.follow(spark, store, NAMESPACES)
    return published


def loaded_table(spark: SparkSession, store: str, version: versions.Version, member: str) -> DataFrame:
    """A typed table of a version with the member's known columns and the quarter."""
    schema = schemas.with_quarter(schemas.MEMBER_SCHEMAS[member])
    return versions.read(spark, store, version.tables[schemas.MEMBER_TABLES[member]]).select(*schema.fieldNames())


def conform_rejects_with_quarter(lines: DataFrame) -> DataFrame:
    """Rejected lines of all four members with their quarter."""
    parts = [conform(lines, m).where(F.col("_rejected"))
             .select(F.col("_archive_path").alias("archive_path"), F.col("_member").alias("member"),
                     F.col("_line_no").alias("line_no"), F.col("_reason").alias("reason"),
                     F.col("_line").alias("line"), "src_year", "src_quarter")
             for m in schemas.DATA_MEMBERS]
    return reduce(DataFrame.unionByName, parts)


def log_member_counts(lines: DataFrame, rejects: DataFrame) -> DataFrame:
    """Record count of every loaded member (one row per archive and member)."""
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    counts = data.groupBy("archive_path", "member").agg(F.count(F.lit(1)).alias("records"))
    rejected = rejects.groupBy("archive_path", "member").agg(F.count(F.lit(1)).alias("rejected"))
    summary = counts.join(rejected, ["archive_path", "member"], "left").fillna(0, ["rejected"])
    for r in summary.collect():
        log.info("loaded %s %s: %d records, %d rejected", r.archive_path, r.member, r.records, r.rejected)
    return summary


def load_quarter_archives_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole load of every archive; returns the typed number rows."""
    store = session.warehouse_root(spark, root) + "/archive_load"
    return loaded_table(spark, store, load_archives(spark, read_table(spark, root, "fsds_archives"), store), "num.txt")


def reload_quarter_job(spark: SparkSession, root: str, year: int | None = None,
                       quarter: int | None = None) -> DataFrame:
    """Reload one quarter (by default the latest the archive store holds)."""
    archives = read_table(spark, root, "fsds_archives")
    if year is None or quarter is None:
        latest = archives.agg(F.max(F.struct("src_year", "src_quarter")).alias("q")).first().q
        year, quarter = latest.src_year, latest.src_quarter
    store = session.warehouse_root(spark, root) + "/archive_load"
    version = load_archives(spark, archives, store, quarter=(int(year), int(quarter)))
    return loaded_table(spark, store, version, "num.txt").where(
        (F.col("src_year") == int(year)) & (F.col("src_quarter") == int(quarter)))


def unpack_archive_members_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all complete archives; archives lacking a member are reported."""
    rows = session.checkpoint(unpacked(read_table(spark, root, "fsds_archives")))
    report_missing_members(member_audit(rows))
    return complete_lines(rows).select("archive_path", "src_year", "src_quarter", "member", "line_no", "line")


def archive_member_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return archive_member_audit(read_table(spark, root, "fsds_archives"))


def read_tsv_tolerant_job(spark: SparkSession, root: str) -> DataFrame:
    return read_tsv_tolerant(archive_lines(read_table(spark, root, "fsds_archives")))


def split_load_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines of all archives, written as a table beside the loaded ones."""
    lines = archive_lines(read_table(spark, root, "fsds_archives"))
    return write_table(load_rejects(lines), session.table_path(spark, root, "archive_rejects"))


def _conform_job(spark: SparkSession, root: str, member: str) -> DataFrame:
    lines = archive_lines(read_table(spark, root, "fsds_archives")).where(F.col("member") == member)
    return typed_rows(lines, member, extra_columns(lines, member))


def conform_sub_types_job(spark: SparkSession, root: str) -> DataFrame:
    return _conform_job(spark, root, "sub.txt")


def conform_pre_types_job(spark: SparkSession, root: str) -> DataFrame:
    return _conform_job(spark, root, "pre.txt")
