"""Where jobs put their output, and how they tell finished output from partial.

Outputs go under a shared root: the folder the session names in
``spark.checkpoint.dir``. On a cluster that is shared storage that every
executor and later runs can reach. Only a local session without that setting
gets a fresh folder of its own.

A saved stage is a folder written by one Spark job. Spark's file commit
protocol writes a ``_SUCCESS`` marker after all tasks have committed, so a
folder with the marker is complete and a folder without it is partial. Each
attempt writes to a new folder; partial folders are ignored and never
deleted, and nothing here removes files.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a stage folder was fully committed."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, which is
    also registered as its checkpoint folder. A cluster session without it is
    an error, because a machine-local folder would not survive an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")
    root = tempfile.mkdtemp(prefix="pairscore-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_id() -> str:
    """A run label that sorts by start time and never repeats."""
    now = time.time_ns()
    start = time.strftime("run-%Y%m%d-%H%M%S", time.gmtime(now // 10**9))
    return f"{start}-{now % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh output folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/pairscore/{job}/{run_id or new_run_id()}"


def input_fingerprint(spark: SparkSession, paths: list[str], *params: object) -> str:
    """A short digest of the input files (names, sizes, modification times) and
    parameters. Equal inputs give equal digests, so a job can find its own
    earlier output again; changed inputs give a new digest."""
    digest = hashlib.sha256()
    for path in paths:
        fs, hpath = _fs_path(spark, path)
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode("utf-8"))
    for param in params:
        digest.update(repr(param).encode("utf-8"))
    return digest.hexdigest()[:16]


def new_attempt(stage_dir: str) -> str:
    """A fresh attempt folder inside a stage folder."""
    return f"{stage_dir.rstrip('/')}/{new_run_id().replace('run-', 'attempt-')}"


def complete_attempts(spark: SparkSession, stage_dir: str) -> list[str]:
    """Names of the committed attempts of a stage, oldest first."""
    names = [name for name in list_dirs(spark, stage_dir) if name.startswith("attempt-")]
    return [name for name in names if is_complete(spark, f"{stage_dir.rstrip('/')}/{name}")]


def latest_complete(spark: SparkSession, stage_dir: str) -> str | None:
    """The newest committed attempt of a stage, or None if there is none yet."""
    names = complete_attempts(spark, stage_dir)
    return f"{stage_dir.rstrip('/')}/{names[-1]}" if names else None


def save_table(df, name: str, partition_by: list[str] | None = None):
    """Write ``df`` once as Parquet into a new folder under the shared root and
    return the saved table.

    This cuts the lineage: later stages read the saved rows instead of
    recomputing them, and a lost executor costs a re-read, not a re-run of
    everything upstream. With ``partition_by``, readers that filter on those
    columns read only the matching folders.
    """
    path = job_dir(df.sparkSession, name)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # An empty partitioned table has no file to take a schema from.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
