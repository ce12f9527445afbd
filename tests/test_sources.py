"""Archive, JSON and link sources against brute-force Python readings of the same bytes."""

import datetime as dt
import io
import re
import zipfile
from collections import Counter
from decimal import Decimal, InvalidOperation

import duckdb
import pytest
from pyspark.sql import functions as F

from filingmart.sources import archives, versions
from filingmart.sources.tables import read_table
from tests.conftest import data_root

WANTED = ("sub.txt", "num.txt", "pre.txt", "tag.txt")
NUM_COLS = ["adsh", "tag", "version", "ddate", "qtrs", "uom", "segments", "coreg", "value", "footnote"]


def brute_lines(rows):
    """(path, year, quarter, member, line_no, line) for archives with all four members."""
    out = []
    for path, year, quarter, content in rows:
        z = zipfile.ZipFile(io.BytesIO(content))
        names = {i.filename.lower(): i for i in z.infolist()}
        if any(m not in names for m in WANTED):
            continue
        for m in WANTED:
            data = z.read(names[m])
            parts = data.split(b"\n")
            if parts and parts[-1] == b"":
                parts = parts[:-1]
            for no, raw in enumerate(parts, start=1):
                if raw.endswith(b"\r"):
                    raw = raw[:-1]
                out.append((path, year, quarter, m, no, raw.decode("utf-8", errors="replace")))
    return out


def archive_rows(root):
    return duckdb.sql(f"SELECT archive_path, src_year, src_quarter, content "
                      f"FROM read_parquet('{root}/fsds_archives.parquet')").fetchall()


def bind(lines, member, cols):
    headers, out = {}, []
    for path, _, _, m, no, line in lines:
        if m != member:
            continue
        if no == 1:
            headers[path] = line.split("\t")
            continue
        if line == "":
            continue
        f = line.split("\t")
        h = headers[path]
        row = {}
        for c in cols:
            i = h.index(c) if c in h else -1
            v = f[i] if 0 <= i < len(f) else None
            row[c] = v if v != "" else None
        out.append((path, no, row))
    return out


def parse_num(row):
    bad = []
    ddate = qtrs = value = None
    if row["ddate"] is not None:
        try:
            assert re.fullmatch(r"[0-9]{8}", row["ddate"])
            ddate = dt.datetime.strptime(row["ddate"], "%Y%m%d").date()
        except (AssertionError, ValueError):
            bad.append("ddate")
    if row["qtrs"] is not None:
        if re.fullmatch(r"[+-]?[0-9]+", row["qtrs"]):
            qtrs = int(row["qtrs"])
        else:
            bad.append("qtrs")
    if row["value"] is not None:
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", row["value"]):
            try:
                value = Decimal(row["value"]).quantize(Decimal("0.0001"))
            except InvalidOperation:
                bad.append("value")
        else:
            bad.append("value")
    return bad, ddate, qtrs, value


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_root(request.param)


def test_unpack_matches_zipfile(spark, root):
    want = brute_lines(archive_rows(root))
    got = [tuple(r) for r in archives.unpack_archive_members(read_table(spark, root, "fsds_archives")).collect()]
    assert Counter(got) == Counter(want)


def test_read_tsv_tolerant_binds_by_header(spark, root):
    lines = brute_lines(archive_rows(root))
    want = [(p, no, *[r[c] for c in NUM_COLS]) for p, no, r in bind(lines, "num.txt", NUM_COLS)]
    got = [tuple(r) for r in archives.read_tsv_tolerant_job(spark, root).collect()]
    assert Counter(got) == Counter(want)


def test_typed_numbers_and_rejects(spark, root):
    lines = brute_lines(archive_rows(root))
    quarter = {p: (y, q) for p, y, q, *_ in lines}
    good, bad = [], []
    for path, no, row in bind(lines, "num.txt", NUM_COLS):
        failed, ddate, qtrs, value = parse_num(row)
        if failed:
            bad.append((path, "num.txt", no, ",".join(failed)))
        else:
            good.append((row["adsh"], row["tag"], row["version"], ddate, qtrs, row["uom"], row["segments"],
                         row["coreg"], value, row["footnote"], *quarter[path]))
    got = archives.typed_rows(archives.archive_lines(read_table(spark, root, "fsds_archives")), "num.txt")
    assert Counter(tuple(r) for r in got.collect()) == Counter(good)
    rejects = archives.load_rejects(archives.archive_lines(read_table(spark, root, "fsds_archives")))
    got_bad = [(r.archive_path, r.member, r.line_no, r.reason) for r in rejects.where(F.col("member") == "num.txt").collect()]
    assert Counter(got_bad) == Counter(bad)


def test_audit(spark, root):
    got = {r.archive_path: r for r in archives.archive_member_audit_job(spark, root).collect()}
    for path, _, _, content in archive_rows(root):
        z = zipfile.ZipFile(io.BytesIO(content))
        names = [i.filename for i in z.infolist()]
        r = got[path]
        assert r.present == sorted(n for n in WANTED if n in names)
        assert r.missing == sorted(n for n in WANTED if n not in names)
        assert r.extra == sorted(n for n in names if n not in WANTED)
        if "num.txt" in names:
            data = z.read("num.txt").split(b"\n")
            assert r.num_lines == sum(1 for x in data[1:] if x.rstrip(b"\r") != b"")


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_made_up_archives(spark, tmp_path):
    # Made-up archives for the test: odd lines in both number layouts.
    sub = b"adsh\tcik\tname\tsic\tform\tperiod\tfy\tfp\tfiled\taccepted\tcountryba\n" \
          b"X-1\t1\tA & B\t\t10-K\t20231231\t2023\tFY\t20240115\t2024-01-15 10:00:00.0\tUS\n"
    pre = b"adsh\treport\tline\tstmt\ttag\tversion\tplabel\n" \
          b"X-1\t2\t1\tBS\tCash\tgaap/2023\tCash\nX-1\tx\t2\tBS\tDebt\tgaap/2023\tDebt\n"
    tag = b"tag\tversion\tcustom\tabstract\tdatatype\tiord\tcrdr\ttlabel\tdoc\nCash\tgaap/2023\t0\t0\tmonetary\tI\tD\tCash\t\n"
    nine = (b"adsh\ttag\tversion\tcoreg\tddate\tqtrs\tuom\tvalue\tfootnote\r\n"
            b"X-1\tCash\tgaap/2023\t\t20231231\t0\tUSD\t10.5\t\r\n"
            b"\r\n"
            b"X-1\tShort\tgaap/2023\r\n"
            b"X-1\tLong\tgaap/2023\t\t20231231\t0\tUSD\t1\tnote\textra\tmore\r\n"
            b"X-1\t\"Quoted\tgaap/2023\t\t20230231\t0\tUSD\tabc\t\\N\r\n"
            b"X-1\tBad\xff\tgaap/2023\t\t20231231\t1\tUSD\t-2\t")
    ten = (b"adsh\ttag\tversion\tddate\tqtrs\tuom\tsegments\tcoreg\tvalue\tfootnote\n"
           b"X-2\tCash\tgaap/2023\t20240331\t0\tUSD\tAxis=M;\tSub\t+3\t\n")
    rows = [("a/2023q3.zip", 2023, 3, make_zip({"sub.txt": sub, "num.txt": nine, "pre.txt": pre, "tag.txt": tag,
                                                 "readme.htm": b"<p>x</p>"})),
            ("b/2023q4.zip", 2023, 4, make_zip({"sub.txt": sub, "num.txt": ten, "pre.txt": pre, "tag.txt": tag})),
            ("c/2023q4.zip", 2023, 4, make_zip({"sub.txt": sub, "num.txt": ten, "tag.txt": tag}))]
    df = spark.createDataFrame(rows, "archive_path string, src_year int, src_quarter int, content binary")
    lines = archives.archive_lines(df)
    num = sorted(archives.typed_rows(lines, "num.txt").collect(), key=lambda r: (r.src_quarter, r.tag or ""))
    assert [(r.tag, r.value, r.segments, r.src_quarter) for r in num] == [
        ("Bad�", Decimal("-2.0000"), None, 3), ("Cash", Decimal("10.5000"), None, 3),
        ("Long", Decimal("1.0000"), None, 3), ("Short", None, None, 3), ("Cash", Decimal("3.0000"), "Axis=M;", 4)]
    assert [r.footnote for r in num if r.tag == "Long"] == ["note"]
    rejects = {(r.archive_path, r.member, r.reason) for r in archives.load_rejects(lines).collect()}
    assert rejects == {("a/2023q3.zip", "num.txt", "ddate,value"), ("a/2023q3.zip", "pre.txt", "report"),
                       ("b/2023q4.zip", "pre.txt", "report")}
    subs = archives.typed_rows(lines, "sub.txt", archives.extra_columns(lines, "sub.txt")).collect()
    assert subs[0].accepted == dt.datetime(2024, 1, 15, 10, 0) and subs[0].countryba == "US"
    audit = {r.archive_path: r for r in archives.archive_member_audit(df).collect()}
    assert audit["a/2023q3.zip"].extra == ["readme.htm"] and audit["a/2023q3.zip"].num_layout == "nine"
    assert audit["c/2023q4.zip"].missing == ["pre.txt"] and audit["b/2023q4.zip"].num_layout == "ten"
    assert archives.report_missing_members(archives.archive_member_audit(df)) == [("c/2023q4.zip", "pre.txt")]


def test_reload_quarter_is_idempotent(spark, tmp_path):
    root = data_root("sf0.001")
    all_archives = read_table(spark, root, "fsds_archives")
    out = str(tmp_path / "load")
    numbers = lambda version: Counter(tuple(r) for r in archives.loaded_table(spark, out, version, "num.txt").collect())
    before = numbers(archives.load_archives(spark, all_archives, out))
    q = all_archives.select("src_year", "src_quarter").first()
    for _ in range(2):
        archives.load_archives(spark, all_archives, out, quarter=(q.src_year, q.src_quarter))
    assert numbers(versions.version(spark, out)) == before
    assert numbers(archives.load_archives(spark, all_archives, out, quarter=(1999, 1))) == before


SUB_TYPED = {"cik": "long", "sic": "int", "fy": "int", "period": "date", "filed": "date", "accepted": "ts"}
PRE_TYPED = {"report": "int", "line": "int"}
TAG_TYPED = {"custom": "int", "abstract": "int"}


def parse_field(kind, text):
    """Brute-force parse of one typed field: (ok, value)."""
    if text is None:
        return True, None
    if kind in ("int", "long"):
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return False, None
        v = int(text)
        limit = 2**31 if kind == "int" else 2**63
        return (-limit <= v < limit), (v if -limit <= v < limit else None)
    if kind == "date":
        try:
            assert re.fullmatch(r"[0-9]{8}", text)
            return True, dt.datetime.strptime(text, "%Y%m%d").date()
        except (AssertionError, ValueError):
            return False, None
    if kind == "ts":
        m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{1,9}))?", text)
        if not m:
            return False, None
        try:
            base = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
        micros = int((m.group(3) or "0").ljust(9, "0")[:6])
        return True, base.replace(microsecond=micros)
    raise AssertionError(kind)


@pytest.mark.parametrize("member,typed,job", [("sub.txt", SUB_TYPED, archives.conform_sub_types_job),
                                               ("pre.txt", PRE_TYPED, archives.conform_pre_types_job)])
def test_conform_members(spark, root, member, typed, job):
    lines = brute_lines(archive_rows(root))
    quarter = {p: (y, q) for p, y, q, *_ in lines}
    got_df = job(spark, root)
    cols = [c for c in got_df.columns if c not in ("src_year", "src_quarter")]
    want = []
    for path, _, row in bind(lines, member, cols):
        out, ok = [], True
        for c in cols:
            if c in typed:
                good, value = parse_field(typed[c], row[c])
                ok &= good
                out.append(value)
            else:
                out.append(row[c])
        if ok:
            want.append((*out, *quarter[path]))
    assert Counter(tuple(r) for r in got_df.collect()) == Counter(want)


def test_rejects_of_all_members(spark, root):
    lines = brute_lines(archive_rows(root))
    want = []
    specs = {"num.txt": {"ddate": "date", "qtrs": "int"}, "sub.txt": SUB_TYPED, "pre.txt": PRE_TYPED,
             "tag.txt": TAG_TYPED}
    headers = {(p, m): line.split("\t") for p, _, _, m, no, line in lines if no == 1}
    for member, typed in specs.items():
        for path, no, row in bind(lines, member, list(typed) + (["value"] if member == "num.txt" else [])):
            failed = [c for c in typed if not parse_field(typed[c], row[c])[0]]
            if member == "num.txt" and parse_num({"ddate": None, "qtrs": None, "value": row["value"]})[0]:
                failed.append("value")
            if failed:
                order = headers[(path, member)]
                failed.sort(key=lambda c: order.index(c) if c in order else -1)
                want.append((path, member, no, ",".join(failed)))
    got = archives.split_load_rejects_job(spark, root).collect()
    assert Counter((r.archive_path, r.member, r.line_no, r.reason) for r in got) == Counter(want)
