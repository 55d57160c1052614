"""Session helpers: settings every job relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
import zlib

from pyspark.sql import SparkSession

# Settings the jobs rely on. Timestamps are compared as UTC instants and calendar days are UTC
# days, so the session zone is pinned. Adaptive execution re-plans joins from runtime sizes
# (a small side becomes a broadcast only after its real size is known) and splits skewed
# partitions, which matters because one instrument can carry a large share of all news.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "newsimpact",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings; for local runs and tests."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_job_settings(spark: SparkSession) -> None:
    """Apply the settings that results depend on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor can reach; jobs write intermediate
    tables and their outputs below it so that a lost executor never loses finished work.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
        # A single-machine session has no shared storage to name; its own scratch folder is
        # reachable by every task because they all run on this machine.
        root = tempfile.mkdtemp(prefix="newsimpact-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, below the shared checkpoint folder.

    Every run writes to a new folder, so a rerun never mixes with or appends to an older
    run's files and nothing written by someone else is ever removed.
    """
    root = checkpoint_root(spark)
    return f"{root}/newsimpact/{job}/run-{uuid.uuid4().hex[:12]}"


def _hadoop(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that system takes it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), where


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any storage that Spark reads."""
    system, where = _hadoop(spark, path)
    return system.exists(where)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any storage that Spark reads."""
    system, where = _hadoop(spark, path)
    return system.exists(where) and system.getFileStatus(where).isFile()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder ``path``; none if there is no such folder."""
    system, where = _hadoop(spark, path)
    return [status.getPath().getName() for status in system.listStatus(where)] if system.exists(where) else []


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, compressed or not; '' if it is empty."""
    system, where = _hadoop(spark, path)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(system.getConf()).getCodec(where)
    stream = system.open(where)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(
        codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def dataset_folder(spark: SparkSession, name: str, root: str) -> str:
    """The folder that keeps dataset ``name`` of the tables in ``root``, the same in every run."""
    return f"{checkpoint_root(spark)}/newsimpact/datasets/{name}/{zlib.crc32(root.rstrip('/').encode()):08x}"
