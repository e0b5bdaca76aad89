"""Streaming jobs over car samples as they arrive.

Samples arrive as files (Parquet here; any file source works the same) in
no particular time order. Catalog tables are static and small; they are
joined to the stream by broadcast after a size check.

* :func:`start_store_writer` keeps an append-only store of in-session
  samples of roster cars, partitioned by year and meeting. The file sink
  records committed files in its own log, so a restarted query neither
  loses nor repeats rows.
* :func:`start_driver_profile` and :func:`start_chunk_counts` keep running
  aggregates. Each micro-batch writes the aggregates of its own rows under
  its batch id (replacing that batch's folder if the batch is replayed after
  a failure), and the readers combine the batches. So the executors hold no
  state store, which would keep threads for every shuffle partition.

Late rows are accepted: no watermark drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitlane.functions.paths import meeting_slug
from pitlane.functions.timestamps import to_micros
from pitlane.operators import catalog as cat
from pitlane.operators.chunks import CHUNK_MINUTES, session_bounds, width_micros
from pitlane.operators.samples import with_instant
from pitlane.operators.sizing import broadcast_if_small
from pitlane.sources.tables import CHANNELS

SAMPLE_STREAM_SCHEMA = (
    "session_key bigint, driver_number bigint, date string, speed bigint, rpm bigint, throttle bigint, "
    "brake bigint, gear bigint, drs bigint, meeting_key bigint"
)


def read_sample_stream(
    spark: SparkSession, folder: str, name_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Car samples arriving as Parquet files in ``folder`` (only names matching ``name_pattern`` if given)."""
    r = spark.readStream.schema(SAMPLE_STREAM_SCHEMA)
    if name_pattern:
        r = r.option("pathGlobFilter", name_pattern)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def _chunked(stream: DataFrame, sessions: DataFrame, minutes: int) -> DataFrame:
    """Stream rows inside their session, with their chunk number and the session bounds."""
    b = broadcast_if_small(
        session_bounds(sessions)
        .where(F.col("end").isNotNull() & (F.col("end") > F.col("start")))
        .select("session_key", "start", "end")
    )
    x = with_instant(stream, for_ranges=True).join(b, "session_key")
    x = x.where((F.col("instant") >= F.col("start")) & (F.col("instant") < F.col("end")))
    k = F.floor((to_micros("instant") - to_micros("start")) / F.lit(width_micros(minutes))).cast("bigint")
    return x.withColumn("chunk_number", k)


def _upsert_by_batch(out_path: str):
    """foreachBatch sink: each batch's updated rows go to their own batch folder (idempotent on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out_path}/batch_id={batch_id}"
        )

    return write


def start_chunk_counts(
    stream: DataFrame,
    sessions: DataFrame,
    out_path: str,
    checkpoint: str,
    minutes: int = CHUNK_MINUTES,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running count of samples and distinct instants per car and session chunk.

    The stream keeps no state: each batch writes its own counts by instant,
    and reading adds them up. Late rows count whenever they arrive, and a
    batch that runs again replaces its folder.
    """
    write = _upsert_by_batch(out_path)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy("session_key", "driver_number", "chunk_number", "instant").agg(F.count("*").alias("n")), batch_id)

    rows = _chunked(stream, sessions, minutes).select("session_key", "driver_number", "chunk_number", "instant")
    w = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count_batch)
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_chunk_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Current chunk counts: n_records (repeats counted) and n_distinct_instants per chunk."""
    u = spark.read.parquet(out_path)
    instants = u.groupBy("session_key", "driver_number", "chunk_number", "instant").agg(F.sum("n").alias("n"))
    return instants.groupBy("session_key", "driver_number", "chunk_number").agg(
        F.sum("n").cast("bigint").alias("n_records"), F.count("*").alias("n_distinct_instants")
    )


def start_driver_profile(
    stream: DataFrame, sessions: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the running speed profile per session and car (in-session rows, repeats counted).

    The stream keeps no state: each batch writes the profile of its own rows,
    and reading combines them.
    """
    write = _upsert_by_batch(out_path)

    def profile_batch(batch: DataFrame, batch_id: int) -> None:
        prof = batch.groupBy("session_key", "driver_number").agg(
            F.count("*").alias("n_samples"),
            F.count("speed").alias("speed_count"),
            # As a double, like avg: damaged records may hold speeds whose sum no bigint can take.
            F.sum(F.col("speed").cast("double")).alias("speed_sum"),
            F.min("speed").alias("speed_min"),
            F.max("speed").alias("speed_max"),
        )
        write(prof, batch_id)

    rows = _chunked(stream, sessions, CHUNK_MINUTES).select("session_key", "driver_number", "speed")
    w = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(profile_batch)
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_driver_profile(spark: SparkSession, out_path: str) -> DataFrame:
    """Current profile per session and car, over the rows of all batches."""
    u = spark.read.parquet(out_path)
    return u.groupBy("session_key", "driver_number").agg(
        F.sum("n_samples").alias("n_samples"),
        F.sum("speed_count").alias("speed_count"),
        F.try_divide(F.sum("speed_sum"), F.sum("speed_count")).alias("speed_mean"),
        F.min("speed_min").alias("speed_min"),
        F.max("speed_max").alias("speed_max"),
    )


def start_store_writer(
    stream: DataFrame,
    meetings: DataFrame,
    sessions: DataFrame,
    drivers: DataFrame,
    store_path: str,
    checkpoint: str,
    minutes: int = CHUNK_MINUTES,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending in-session samples of roster cars to a store partitioned by year and meeting."""
    roster = broadcast_if_small(cat.roster(drivers))
    races = broadcast_if_small(
        sessions.select("session_key", "meeting_key")
        .join(meetings.select("meeting_key", "year", "meeting_name"), "meeting_key")
        .select("session_key", "year", meeting_slug("meeting_name").alias("meeting_slug"))
    )
    x = _chunked(stream, sessions, minutes).join(roster, ["session_key", "driver_number"]).join(races, "session_key")
    out = x.select(
        "year",
        "meeting_slug",
        "name_acronym",
        "session_key",
        "driver_number",
        "chunk_number",
        F.col("instant").alias("date"),
        *CHANNELS,
    )
    w = (
        out.writeStream.format("parquet")
        .option("path", store_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("year", "meeting_slug")
        .outputMode("append")
    )
    return (w.trigger(availableNow=True) if available_now else w).start()


STORE_SCHEMA = (
    "name_acronym string, session_key bigint, driver_number bigint, chunk_number bigint, date timestamp, "
    + ", ".join(f"{c} bigint" for c in CHANNELS)
    + ", year bigint, meeting_slug string"
)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Committed rows of the streamed store (the sink's log hides files of unfinished batches)."""
    return spark.read.schema(STORE_SCHEMA).parquet(store_path).select(
        "year",
        "meeting_slug",
        "name_acronym",
        "session_key",
        "driver_number",
        "chunk_number",
        "date",
        *CHANNELS,
    )
