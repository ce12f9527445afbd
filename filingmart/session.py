"""Where jobs keep their outputs, and small file-system helpers.

Jobs never hard-code a location.  Output tables go under the warehouse root,
which is the ``filingmart.warehouse`` setting when present and otherwise a
folder below ``spark.sql.warehouse.dir`` named after the input data set, so
the outputs of different data sets never mix.  Lineage is cut with
``DataFrame.checkpoint()`` into the cluster's ``spark.checkpoint.dir``; only
when a session has none (a test or a laptop) do we set one below the
warehouse root.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import posixpath
import shutil
import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_SETTING = "filingmart.warehouse"


def _strip_slash(path: str) -> str:
    return path[:-1] if len(path) > 1 and path.endswith("/") else path


def warehouse_root(spark: SparkSession, data_root: str | None = None) -> str:
    """The folder under which jobs write their tables for ``data_root``."""
    configured = spark.conf.get(WAREHOUSE_SETTING, None)
    if configured:
        base = _strip_slash(configured)
    else:
        base = _strip_slash(spark.conf.get("spark.sql.warehouse.dir")) + "/filingmart"
    if data_root is None:
        return base
    root = _strip_slash(str(data_root))
    digest = hashlib.sha1(root.encode("utf-8")).hexdigest()[:10]
    name = posixpath.basename(root) or "data"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in name)
    return f"{base}/{safe}-{digest}"


def table_path(spark: SparkSession, data_root: str | None, name: str) -> str:
    return f"{warehouse_root(spark, data_root)}/{name}"


def new_name() -> str:
    """A folder name that no other run has; later ones sort last."""
    return f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; one below the warehouse when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint that cuts the plan's lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def list_files(spark: SparkSession, folder: str, prefix: str = "part-") -> list[str]:
    fs, jpath = _fs_and_path(spark, folder)
    return sorted(str(st.getPath().toString()) for st in fs.listStatus(jpath)
                  if st.getPath().getName().startswith(prefix))


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def can_join_files(spark: SparkSession, folder: str) -> bool:
    """Whether :func:`join_files` works there: on mounted folders and on file systems that can append whole files."""
    fs, jpath = _fs_and_path(spark, folder)
    return fs.getUri().getScheme() == "file" or bool(fs.hasPathCapability(jpath, "fs.capability.paths.concat"))


def join_files(spark: SparkSession, parts: list[str]) -> str:
    """Join files of one folder in their order; returns the path of the whole.

    No byte passes through the driver.  In a mounted folder every task writes its
    files to their places in the whole, so a task that runs again writes the same
    bytes there; elsewhere the file system appends the files to the first.
    """
    fs = _fs_and_path(spark, parts[0])[0]
    paths = [_fs_and_path(spark, part)[1] for part in parts]
    sizes = [fs.getFileStatus(path).getLen() for path in paths]
    if fs.getUri().getScheme() == "file":
        whole = f"{posixpath.dirname(parts[0])}/joined"
        target = _fs_and_path(spark, whole)[1].toUri().getPath()

        def place(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    with open(row["part"], "rb") as part, open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as out:
                        out.seek(row["start"])
                        shutil.copyfileobj(part, out, 1 << 20)
                yield batch

        places = [(path.toUri().getPath(), start) for path, start in zip(paths, accumulate(sizes, initial=0))]
        spark.createDataFrame(places, "part string, start bigint").repartition(len(places)).mapInArrow(
            place, "part string, start bigint").count()
    else:
        whole, rest = parts[0], [path for path, size in zip(paths[1:], sizes[1:]) if size]
        if rest:
            array = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, len(rest))
            for i, path in enumerate(rest):
                array[i] = path
            fs.concat(paths[0], array)
    if fs.getFileStatus(_fs_and_path(spark, whole)[1]).getLen() != sum(sizes):
        raise OSError(f"{whole} is not as long as its parts")
    return whole


def read_text(spark: SparkSession, path: str) -> str:
    """The whole of a small file."""
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with all its text in one step; False when it exists already."""
    draft = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    fs, source = _fs_and_path(spark, draft)
    stream = fs.create(source, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    _, target = _fs_and_path(spark, path)
    if fs.getUri().getScheme() != "file":
        created = not fs.exists(target) and bool(fs.rename(source, target))
    else:  # renaming a local file would replace an existing one
        try:
            os.link(source.toUri().getPath(), target.toUri().getPath())
            created = True
        except FileExistsError:
            created = False
    if fs.exists(source):
        delete_own(spark, draft)
    return created


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)
