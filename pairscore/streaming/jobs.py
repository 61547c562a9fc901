"""Streaming jobs: ingest, running parse quality, tagged counts and top pairs.

Each job runs its queries until all input that has arrived is processed
(``availableNow``) and returns the resulting table. Passing the same
``out_dir`` again resumes from the checkpoints there: input already processed
is not counted twice, and new files are picked up. Results never depend on
how the input was cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from pairscore.operators import records as P
from pairscore.plans import inputs
from pairscore.plans.saved_stages import rank_from_counts
from pairscore.sources import storage
from pairscore.sources.stopwords import stopword_table
from pairscore.streaming import source

TAGGED_SCHEMA = StructType(
    [
        StructField("lang", StringType()),
        StructField("decade", IntegerType()),
        StructField("tag", StringType()),
        StructField("w1", StringType()),
        StructField("w2", StringType()),
        StructField("cnt", LongType()),
    ]
)

TOP_SCHEMA = StructType(
    [
        StructField("lang", StringType()),
        StructField("decade", IntegerType()),
        StructField("rank", IntegerType()),
        StructField("w1", StringType()),
        StructField("w2", StringType()),
        StructField("c12", LongType()),
        StructField("c1", LongType()),
        StructField("c2", LongType()),
        StructField("n", LongType()),
        StructField("llr", DoubleType()),
    ]
)

QUALITY_COUNTS_SCHEMA = StructType(
    [
        StructField("lang", StringType()),
        StructField("records", LongType()),
        StructField("parsed", LongType()),
        StructField("kept", LongType()),
        StructField("kept_match_count", LongType()),
    ]
)

DISTINCT_SCHEMA = StructType([StructField("lang", StringType()), StructField("distinct_records", LongType())])


def _run(queries) -> None:
    for query in queries:
        query.awaitTermination()


def streaming_ingest_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest corpus records as files arrive: typed rows into one table
    (partitioned by language), unreadable records unchanged into another.

    Both are Spark file sinks, which commit each batch exactly once through
    their metadata log, so a restart neither loses nor repeats rows. Late
    rows are ordinary rows: nothing is dropped for lateness. Returns the
    typed table.
    """
    out = out_dir or storage.job_dir(spark, "streaming_ingest_corpus")
    stream = source.table_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    typed = P.parse_records(stream)
    rejected = P.rejected_records(stream)
    queries = [
        typed.writeStream.format("parquet").partitionBy("lang").option("checkpointLocation", f"{out}/_checkpoints/typed")
        .trigger(availableNow=True).start(f"{out}/typed"),
        rejected.writeStream.format("parquet").partitionBy("lang").option("checkpointLocation", f"{out}/_checkpoints/rejected")
        .trigger(availableNow=True).start(f"{out}/rejected"),
    ]
    _run(queries)
    return spark.read.schema(typed.schema).parquet(f"{out}/typed").select(*P.PARSED_COLUMNS)


def streaming_parse_quality(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-language counts of records read, distinct, parsed, rejected
    and kept, as corpus records stream in.

    Two stateful queries keep the counts in Spark's state store: one sums the
    per-record flags, the other removes repeats across all batches before
    counting distinct records. Each writes its complete (one row per
    language) result per batch.
    """
    out = out_dir or storage.job_dir(spark, "streaming_parse_quality")
    stop = stopword_table(inputs.stop_lines(spark, data_dir))
    stream = source.table_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    parsed = P.with_parsed(stream).select(
        "lang",
        F.col("parsed").isNotNull().alias("is_parsed"),
        F.col("parsed.w1").alias("w1"),
        F.col("parsed.w2").alias("w2"),
        F.col("parsed.match_count").alias("match_count"),
    )
    flagged = P.stopword_flags(parsed, stop)
    kept = F.col("is_parsed") & F.col("kept")
    counts = flagged.groupBy("lang").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("is_parsed").cast("long")).alias("parsed"),
        F.sum(kept.cast("long")).alias("kept"),
        F.sum(F.when(kept, F.col("match_count")).otherwise(0)).alias("kept_match_count"),
    )
    distinct = stream.dropDuplicates(["lang", "key", "value"]).groupBy("lang").agg(F.count(F.lit(1)).alias("distinct_records"))
    queries = [
        counts.writeStream.outputMode("complete").option("checkpointLocation", f"{out}/_checkpoints/counts")
        .foreachBatch(lambda df, epoch: source.write_epoch(df, f"{out}/counts", epoch))
        .trigger(availableNow=True).start(),
        distinct.writeStream.outputMode("complete").option("checkpointLocation", f"{out}/_checkpoints/distinct")
        .foreachBatch(lambda df, epoch: source.write_epoch(df, f"{out}/distinct", epoch))
        .trigger(availableNow=True).start(),
    ]
    _run(queries)
    current = source.read_latest_epoch(spark, f"{out}/counts", QUALITY_COUNTS_SCHEMA)
    distinct_now = source.read_latest_epoch(spark, f"{out}/distinct", DISTINCT_SCHEMA)
    return current.join(distinct_now, "lang", "left").select(
        "lang",
        "records",
        F.coalesce("distinct_records", F.lit(0)).alias("distinct_records"),
        "parsed",
        (F.col("records") - F.col("parsed")).alias("rejected"),
        "kept",
        "kept_match_count",
    )


def tagged_rows(kept: DataFrame) -> DataFrame:
    """Each kept row as its four count rows: pair, first word, second word, total."""
    none = F.lit(None).cast("string")
    levels = F.array(
        F.struct(F.lit("C12").alias("tag"), F.col("w1").alias("w1"), F.col("w2").alias("w2")),
        F.struct(F.lit("C1").alias("tag"), F.col("w1").alias("w1"), none.alias("w2")),
        F.struct(F.lit("C2").alias("tag"), none.alias("w1"), F.col("w2").alias("w2")),
        F.struct(F.lit("N").alias("tag"), none.alias("w1"), none.alias("w2")),
    )
    return kept.select("lang", "decade", "match_count", F.inline(levels))


COUNT_KEYS = ["lang", "decade", "tag", "w1", "w2"]

# Every this many batches the current count table is saved as a snapshot, so
# reading it never replays more than this many batches of changes.
SNAPSHOT_EVERY = 20


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The tagged count table as of the newest batch: the newest snapshot, with
    each key changed since then taking the count of the last batch that
    changed it."""
    snapshot = source.latest_complete_epoch(spark, f"{out_dir}/snapshots")
    after = snapshot[0] if snapshot else -1
    log = source.read_epochs(spark, f"{out_dir}/changes", TAGGED_SCHEMA, after=after)
    if snapshot:
        base = spark.read.schema(TAGGED_SCHEMA).parquet(snapshot[1]).withColumn("epoch", F.lit(after).cast("long"))
        log = base.unionByName(log)
    return log.groupBy(*COUNT_KEYS).agg(F.max_by("cnt", "epoch").alias("cnt")).select(*TAGGED_SCHEMA.fieldNames())


def _upsert(spark: SparkSession, out_dir: str, changed: DataFrame, epoch: int, snapshot_every: int) -> None:
    """Save one batch's changed counts; every ``snapshot_every`` batches also
    save the whole current table as a snapshot."""
    source.write_epoch(changed, f"{out_dir}/changes", epoch)
    if (epoch + 1) % snapshot_every == 0:
        source.write_epoch(current_counts(spark, out_dir), f"{out_dir}/snapshots", epoch)


def _counts_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    stop = stopword_table(inputs.stop_lines(spark, data_dir))
    stream = source.table_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    kept = P.decade_bucket(P.stopword_filter(P.parse_records(stream), stop))
    return tagged_rows(kept).groupBy("lang", "decade", "tag", "w1", "w2").agg(F.sum("match_count").alias("cnt"))


def streaming_tagged_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """Keep the tagged count table current as corpus records stream in.

    A stateful aggregation holds the running sums in the state store; each
    batch emits the keys it changed with their new sums, which are upserted
    into the saved table: a change log per batch plus a periodic snapshot,
    read as the newest value per key. Returns the table after all input.
    """
    out = out_dir or storage.job_dir(spark, "streaming_tagged_counts")
    counts = _counts_stream(spark, data_dir, max_files_per_trigger)
    query = (
        counts.writeStream.outputMode("update").option("checkpointLocation", f"{out}/_checkpoints/counts")
        .foreachBatch(lambda df, epoch: _upsert(spark, out, df, epoch, snapshot_every))
        .trigger(availableNow=True).start()
    )
    _run([query])
    return current_counts(spark, out)


def streaming_top_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    k: int = 100,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """Keep the flagship top pairs current while corpus records stream in.

    Each batch upserts its changed counts, then re-ranks the language and
    decade groups it touched from the current count table and saves them,
    with the other groups' rankings carried over, as the new result. (A new
    record changes its group total and with it every score of the group, so
    a touched group is re-ranked whole.) Returns the last result.
    """
    out = out_dir or storage.job_dir(spark, "streaming_top_pairs")
    counts = _counts_stream(spark, data_dir, max_files_per_trigger)

    def each_batch(changed: DataFrame, epoch: int) -> None:
        _upsert(spark, out, changed, epoch, snapshot_every)
        result_dir = f"{out}/result"
        previous = source.read_latest_epoch(spark, result_dir, TOP_SCHEMA)
        saved = source.complete_epochs(spark, f"{out}/changes", after=epoch - 1)
        if not saved:
            return
        # Groups whose counts changed in this batch, read from the saved
        # change log (at most one row per language and decade).
        touched = F.broadcast(spark.read.schema(TAGGED_SCHEMA).parquet(saved[0][1]).select("lang", "decade").distinct())
        fresh = rank_from_counts(current_counts(spark, out).join(touched, ["lang", "decade"], "left_semi"), k)
        unchanged = previous.join(touched, ["lang", "decade"], "left_anti")
        source.write_epoch(unchanged.unionByName(fresh.select(*TOP_SCHEMA.fieldNames())), result_dir, epoch)

    query = (
        counts.writeStream.outputMode("update").option("checkpointLocation", f"{out}/_checkpoints/counts")
        .foreachBatch(each_batch).trigger(availableNow=True).start()
    )
    _run([query])
    return source.read_latest_epoch(spark, f"{out}/result", TOP_SCHEMA)
