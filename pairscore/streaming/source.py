"""Corpus records as a stream of files, and per-batch output folders.

Streaming jobs read corpus record files (Parquet, schema ``lang, key,
value``) as they arrive in a folder. Progress lives in a checkpoint folder,
so a stopped job restarts where it left off.

Jobs whose sink is not Spark's own file sink write each micro-batch into an
epoch folder. A batch that is replayed after a failure finds its committed
folder and writes nothing; a partial attempt from a crash is ignored, never
deleted, and a new attempt folder is written next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.sources import storage
from pairscore.sources.tables import NGRAM_RECORDS, table_path


def corpus_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream corpus record files from ``folder`` (optionally only files matching
    ``file_glob``), with the fixed record schema."""
    reader = spark.readStream.schema(NGRAM_RECORDS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str = "ngram_records", **options) -> DataFrame:
    """Stream one table of a data folder (``<data_dir>/<name>.parquet``).

    A table stored as a folder of part files is streamed as that folder, so
    new part files are picked up as they land; a table stored as one file is
    streamed from its folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    if storage.is_dir(spark, path):
        return corpus_stream(spark, path, **options)
    return corpus_stream(spark, data_dir, f"{name}.parquet", **options)


def _epoch_dir(base: str, epoch: int) -> str:
    return f"{base.rstrip('/')}/epoch={epoch:012d}"


def write_epoch(df: DataFrame, base: str, epoch: int) -> None:
    """Save one micro-batch's rows once: skip if this epoch is already committed."""
    spark = df.sparkSession
    folder = _epoch_dir(base, epoch)
    if storage.latest_complete(spark, folder) is not None:
        return
    df.write.parquet(storage.new_attempt(folder))


def _epoch_numbers(spark: SparkSession, base: str) -> list[int]:
    """Epoch numbers that have a folder, oldest first (one listing call)."""
    return sorted(int(name.split("=", 1)[1]) for name in storage.list_dirs(spark, base) if name.startswith("epoch="))


def complete_epochs(spark: SparkSession, base: str, after: int = -1) -> list[tuple[int, str]]:
    """``(epoch, folder)`` of every committed epoch newer than ``after``, oldest
    first. Only those epochs' folders are checked for a commit marker."""
    found = []
    for epoch in _epoch_numbers(spark, base):
        if epoch > after:
            done = storage.latest_complete(spark, _epoch_dir(base, epoch))
            if done is not None:
                found.append((epoch, done))
    return found


def latest_complete_epoch(spark: SparkSession, base: str) -> tuple[int, str] | None:
    """The newest committed epoch, found by checking folders newest first."""
    for epoch in reversed(_epoch_numbers(spark, base)):
        done = storage.latest_complete(spark, _epoch_dir(base, epoch))
        if done is not None:
            return epoch, done
    return None


def read_epochs(spark: SparkSession, base: str, schema, after: int = -1) -> DataFrame:
    """Committed epochs newer than ``after`` as one table with an ``epoch``
    column, read in a single scan whatever the number of epochs."""
    paths = [path for _, path in complete_epochs(spark, base, after)]
    if not paths:
        return spark.createDataFrame([], schema).withColumn("epoch", F.lit(0).cast("long"))
    epoch = F.regexp_extract(F.col("_metadata.file_path"), r"epoch=([0-9]+)", 1).cast("long")
    return spark.read.schema(schema).parquet(*paths).withColumn("epoch", epoch)


def read_latest_epoch(spark: SparkSession, base: str, schema) -> DataFrame:
    """The newest committed epoch, or an empty table before the first batch."""
    latest = latest_complete_epoch(spark, base)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest[1])
