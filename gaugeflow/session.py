"""Session helpers: a sensible local session and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "gaugeflow") -> SparkSession:
    """A local session for tests and single-node runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions",
                             str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for materialised tables and lineage cuts.

    This is the checkpoint folder the cluster names (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``).  Only a local master may fall back
    to a fresh private folder; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; gaugeflow needs a shared folder "
            "for its tables and checkpoints on a cluster")
    folder = tempfile.mkdtemp(prefix="gaugeflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, never used folder name under the scratch root."""
    return f"{scratch_root(spark)}/{kind}/{uuid.uuid4().hex}"


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write job finished in ``folder`` (it left _SUCCESS)."""
    return path_exists(spark, folder.rstrip("/") + "/_SUCCESS")


def write_whole(spark: SparkSession, folder: str, write: Callable[[str], None]) -> None:
    """Has ``write`` fill a new folder, which then becomes ``folder`` in one step.

    So ``folder`` holds a finished write whenever it exists, and a folder that
    exists is left as it is.  What an interrupted attempt wrote stays under
    ``_attempts`` beside it, which Spark's readers skip.
    """
    if path_exists(spark, folder):
        return
    parent = folder.rstrip("/").rpartition("/")[0]
    attempt = f"{parent}/_attempts/{uuid.uuid4().hex}"
    write(attempt)
    fs, source = hadoop_fs(spark, attempt)
    if not fs.rename(source, hadoop_fs(spark, folder)[1]):
        raise OSError(f"cannot move {attempt} to {folder}")


def list_children(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(jpath)]


def partition_folders(spark: SparkSession, root: str, column: str, values: list) -> list[str]:
    """The existing ``column=value`` folders of a partitioned table."""
    root = root.rstrip("/")
    return [folder for value in sorted(values)
            if path_exists(spark, folder := f"{root}/{column}={value}")]


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Size, number of files and modification time of each path."""
    import hashlib
    digest = hashlib.sha1()
    for path in paths:
        fs, jpath = hadoop_fs(spark, path)
        digest.update(path.encode())
        if not fs.exists(jpath):
            continue
        summary = fs.getContentSummary(jpath)
        state = (summary.getLength(), summary.getFileCount(), fs.getFileStatus(jpath).getModificationTime())
        digest.update(repr(state).encode())
    return digest.hexdigest()[:16]


def code_fingerprint() -> str:
    """Hash of this package's sources, so cached tables follow code changes."""
    import hashlib
    digest = hashlib.sha1()
    root = os.path.dirname(__file__)
    for base, _dirs, names in sorted(os.walk(root)):
        for name in sorted(names):
            if name.endswith(".py"):
                with open(os.path.join(base, name), "rb") as handle:
                    digest.update(handle.read())
    return digest.hexdigest()[:12]
