"""Loads of clean, odd, damaged, old and repeated input."""

import io
import os
import zipfile

import pytest

from filingmart.functions import stats
from filingmart.operators.quality import check_relationship
from filingmart.sources import archives, tables, versions
from filingmart.streaming import jobs

NUM = "adsh\ttag\tversion\tddate\tqtrs\tuom\tsegments\tcoreg\tvalue\tfootnote"
GOOD = {
    "num.txt": f"{NUM}\n0-1\tAssets\tgaap\t20231231\t0\tUSD\t\t\t5\t\n",
    "pre.txt": "adsh\treport\tline\tstmt\ttag\tversion\tplabel\n0-1\t1\t1\tBS\tAssets\tgaap\tAll assets\n",
    "sub.txt": "adsh\tcik\tname\tsic\n0-1\t7\tCompany\t100\n",
    "tag.txt": "tag\tversion\nAssets\tgaap\n",
}


def packed(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return out.getvalue()


def stored(spark, rows):
    return spark.createDataFrame(rows, "archive_path string, src_year int, src_quarter int, content binary")


def test_archives_load_without_rejects(spark, tmp_path):
    archives.load_archives(spark, stored(spark, [("a.zip", 2023, 4, packed(GOOD))]), str(tmp_path))
    assert [(r.adsh, int(r.value)) for r in versions.table(spark, str(tmp_path), "num").collect()] == [("0-1", 5)]


def test_odd_columns_and_damaged_archives(spark, tmp_path):
    odd = GOOD | {"sub.txt": "adsh\tcik\tname\tsic\tco.ba\tNAME\n0-2\t7\tCompany\t100\tx y\tother\n"}
    damaged = bytearray(packed(GOOD))
    damaged[60] ^= 255
    rows = [("odd.zip", 2023, 4, packed(odd)), ("none.zip", 2023, 4, packed({})), ("bad.zip", 2023, 4, bytes(damaged)),
            ("text.zip", 2023, 4, b"no archive"), ("null.zip", 2023, 4, None)]
    archives.load_archives(spark, stored(spark, rows), str(tmp_path))
    found = versions.table(spark, str(tmp_path), "sub").collect()
    assert [(r.adsh, r.name, r["co.ba"]) for r in found] == [("0-2", "Company", "x y")]
    quarantined = versions.table(spark, str(tmp_path), "left_out").collect()
    assert {r.archive_path for r in quarantined} == {"none.zip", "bad.zip", "text.zip", "null.zip"} and all(r.reason for r in quarantined)
    assert archives.archive_member_audit(stored(spark, rows)).count() == 5


def test_streams_take_old_files_and_load_all_tables(spark, tmp_path):
    source = f"{tmp_path}/root/fsds_archives.parquet"
    for k, age in enumerate((0, 30)):
        rows = [(f"{k}.zip", 2023, 1 + k, packed(GOOD | {"num.txt": GOOD["num.txt"].replace("0-1", f"0-{k}")}))]
        stored(spark, rows).coalesce(1).write.mode("append").parquet(source)
        for name in os.listdir(source):
            if age and name.startswith("part") and name not in before:
                then = os.stat(f"{source}/{name}").st_mtime - age * 86400
                os.utime(f"{source}/{name}", (then, then))
        before = set(os.listdir(source))
        stream = tables.read_stream_table(spark, f"{tmp_path}/root", "fsds_archives", maxFilesPerTrigger=1)
        found = jobs.incremental_archive_ingest(spark, stream, f"{tmp_path}/out")
        assert found.count() == k + 1
    for name in ("num", "pre", "sub", "tag"):
        assert versions.table(spark, f"{tmp_path}/out", name).count() == 2


def test_only_data_members_need_to_be_readable(spark, tmp_path):
    # the damage and the encryption flag are made up for the test
    def flipped(members, name, encrypted=False):
        content = bytearray(packed(members))
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            at = archive.getinfo(name).header_offset
        if encrypted:
            content[at + 6] |= 1
            content[content.rindex(b"PK\x01\x02", 0, content.rindex(name.encode())) + 8] |= 1
        else:
            content[at + 30 + len(name) + 3] ^= 255
        return bytes(content)

    more = GOOD | {"readme.htm": "about these data"}
    rows = [("extra.zip", 2023, 4, flipped(more, "readme.htm")), ("locked.zip", 2023, 4, flipped(more, "readme.htm", True)),
            ("bad.zip", 2023, 4, flipped(more, "num.txt")), ("locked-num.zip", 2023, 4, flipped(more, "num.txt", True)),
            ("short.zip", 2023, 4, packed({k: v for k, v in GOOD.items() if k != "tag.txt"}))]
    lines = archives.archive_lines(stored(spark, rows))
    assert {(r.archive_path, r["count"]) for r in lines.groupBy("archive_path").count().collect()} == {("extra.zip", 8), ("locked.zip", 8)}

    stored(spark, rows).write.parquet(f"{tmp_path}/root/fsds_archives.parquet")
    stream = tables.read_stream_table(spark, f"{tmp_path}/root", "fsds_archives")
    assert jobs.incremental_archive_ingest(spark, stream, f"{tmp_path}/out").count() == 2
    left_out = {r.archive_path: r.reason for r in versions.table(spark, f"{tmp_path}/out", "left_out").collect()}
    assert set(left_out) == {"bad.zip", "locked-num.zip", "short.zip"}
    assert "num.txt" in left_out["bad.zip"] and "num.txt" in left_out["locked-num.zip"] and "tag.txt" in left_out["short.zip"]
    audit = {r.archive_path: r.missing for r in versions.table(spark, f"{tmp_path}/out", "audit").collect()}
    assert audit["short.zip"] == ["tag.txt"] and audit["extra.zip"] == []


def test_orphans_keep_repeats_and_nulls(spark):
    child = spark.createDataFrame([("a",), ("b",), ("b",), (None,), (None,)], "adsh string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "adsh string")
    found = [r.adsh for r in check_relationship(child, parent, "adsh").collect()]
    assert sorted(found, key=str) == [None, None, "b", "b"]


@pytest.mark.parametrize("values, median", [([0] * 50 + [1] * 50, 0.5), ([3] * 90 + list(range(10)), 3.0)])
def test_quantiles_of_common_values_gather_few(spark, monkeypatch, values, median):
    monkeypatch.setattr(stats, "SELECT_GATHER", 5)
    table = spark.createDataFrame([("k", float(v)) for v in values], "key string, x double")
    found = stats.exact_percentiles(table, ["key"], "x", [0.5]).first()
    assert (found.n, found.q0) == (100, median)
