"""Small Hadoop FileSystem helpers for the sinks and stateful runs.

They go through Spark's JVM gateway, so they work for every URI scheme the
cluster is configured for (HDFS, object stores, local files).  The gateway
is unavailable under Spark Connect.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, uri: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(uri)


def _conf(spark: SparkSession):
    return spark.sparkContext._jsc.hadoopConfiguration()


def filesystem(spark: SparkSession, uri: str):
    return _path(spark, uri).getFileSystem(_conf(spark))


def parent(spark: SparkSession, uri: str) -> str:
    """The folder holding ``uri`` (the working folder for a bare name)."""
    p = _path(spark, uri).getParent()
    return str(p.toString()) if p is not None else "."


def exists(spark: SparkSession, uri: str) -> bool:
    return bool(filesystem(spark, uri).exists(_path(spark, uri)))


def list_names(spark: SparkSession, uri: str) -> list[str]:
    """Names of the entries directly under ``uri`` (empty if it is absent)."""
    fs = filesystem(spark, uri)
    p = _path(spark, uri)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    fs = filesystem(spark, pattern)
    found = fs.globStatus(_path(spark, pattern)) or []
    return sorted(str(s.getPath().toString()) for s in found if s.isFile())


#: Stores without folders, by URI scheme: renaming copies the object and deletes
#: it, while an upload replaces the object at the moment it is complete.
OBJECT_STORES = frozenset({"s3", "s3a", "s3n", "gs", "oss", "cosn", "obs"})


def write_text_replacing(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small text file at ``uri``, so that readers see the previous file or
    the complete new one.

    On file systems it is written under a hidden temporary name in the same folder,
    then renamed over ``uri`` in one step.  On object stores it is uploaded to
    ``uri`` directly.  If writing fails, the upload is left unfinished and the
    previous object stays."""
    fs = filesystem(spark, uri)
    target = _path(spark, uri)
    data = bytearray(text.encode("utf-8"))
    if str(fs.getUri().getScheme()).lower() in OBJECT_STORES:
        upload = fs.create(target, True)
        upload.write(data)
        upload.close()
        return
    tmp = _path(spark, f"{parent(spark, uri)}/.{target.getName()}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(data)
    finally:
        out.close()
    rename_replacing(spark, str(tmp.toString()), uri)
    if not fs.exists(target):
        raise OSError(f"could not write {uri}")


def write_marker(spark: SparkSession, uri: str) -> None:
    """Create an empty commit marker file."""
    write_text_replacing(spark, uri, "")


def rename_replacing(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``, replacing ``dst`` if it exists, in one
    filesystem operation where the filesystem supports it (HDFS and local
    files do), so readers see either the old or the new file, never a gap or
    a partial file."""
    jvm = _jvm(spark)
    dst_path = _path(spark, dst)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_path.toUri(), _conf(spark))
    rename_options = jvm.org.apache.hadoop.fs.Options.Rename
    gateway = spark.sparkContext._gateway
    opts = gateway.new_array(rename_options, 1)
    opts[0] = rename_options.OVERWRITE
    context.rename(_path(spark, src), dst_path, opts)


def delete_created(spark: SparkSession, uri: str) -> None:
    """Delete a file or folder this process created earlier in the same run."""
    filesystem(spark, uri).delete(_path(spark, uri), True)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, the shared location the cluster
    provides for intermediate data.  In local mode, where every task runs on
    this machine, a new temporary folder is set when none is configured."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint directory: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a folder every executor can reach"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder name below the session's checkpoint directory."""
    return f"{checkpoint_dir(spark).rstrip('/')}/reelscope-{name}-{uuid.uuid4().hex[:12]}"


COMMITTED = "_COMMITTED"


def committed_versions(spark: SparkSession, root: str, prefix: str) -> dict[int, str]:
    """Committed numbered folders below ``root``: ``{number: folder}`` for
    folders named ``<prefix><number>-<token>`` that hold a commit marker.
    Several committed folders with one number (a step redone after it had
    committed) hold the same content; any one of them is returned."""
    found: dict[int, str] = {}
    for name in list_names(spark, root):
        if not name.startswith(prefix):
            continue
        number = name[len(prefix):].split("-", 1)[0]
        if number.isdigit() and exists(spark, f"{root}/{name}/{COMMITTED}"):
            found.setdefault(int(number), f"{root}/{name}")
    return found


def new_version(root: str, prefix: str, number: int) -> str:
    """A fresh folder name for version ``number``: never one an earlier,
    possibly failed, attempt used, so nothing is overwritten."""
    return f"{root}/{prefix}{number:012d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, folder: str) -> None:
    write_marker(spark, f"{folder}/{COMMITTED}")
