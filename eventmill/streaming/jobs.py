"""Structured Streaming versions of the routing jobs.

The log arrives as Parquet files in a folder. Routing is the same column plan as the
batch job (:func:`eventmill.operators.routing.route_events` performs no action), so
the stream and the batch agree row for row. Sinks are Spark's file sinks, which
commit each micro-batch through a log in the sink folder: a restarted query
resumes from its checkpoint, and readers of the sink never see a batch twice or a
partial batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmill.functions.calendar import local_day
from eventmill.operators import routing
from eventmill.operators.rules import BUILTIN_RULES
from eventmill.sources.parts import part_notes, read_parts, replace_parts
from eventmill.sources.tables import TRACK_LOG_SCHEMA, check_rule_columns

EVENT_SINK_SCHEMA = "event string, user_id string, event_ts bigint, attr_key string, attr_value string"

# Jobs with state shuffle each micro-batch, so a long backlog is taken in batches of about this size.
STATEFUL_BATCH_BYTES = 512 * 1024 * 1024

_STATE_STORE = "spark.sql.streaming.stateStore"
_DISK_STATE = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Let streams started inside keep their state on the executors' disks, in a bounded part of memory.

    A setting that the session has already stays, and so does the store of an existing checkpoint.
    """
    unset = [name for name in _DISK_STATE if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, _DISK_STATE[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)


def read_log_stream(
    spark: SparkSession,
    source_dir: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The tracking-log folder as a stream, bound to the declared log schema.

    Files that are there already must have every column that the rules need; a stream would
    read a missing one as NULL and lose feeds without a word. A micro-batch can be limited by files
    or by bytes, not both; it takes one file at least.
    """
    try:
        check_rule_columns(spark.read.parquet(source_dir))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # no file has arrived yet
            raise
    reader = spark.readStream.schema(TRACK_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_routing(
    spark: SparkSession,
    source_dir: str,
    events_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Route arriving log files: accepted events to ``events_dir``, rejected rows to ``rejects_dir``.

    Two queries with their own checkpoints (``<checkpoint_dir>/events`` and
    ``/rejects``); each appends Parquet files through an exactly-once file sink.
    """
    routed = routing.route_events(read_log_stream(spark, source_dir, max_files_per_trigger))
    events = routing.tracked_events(routed)
    rejects = routing.rejected_events(routed)
    queries = []
    for df, path, name in ((events, events_dir, "events"), (rejects, rejects_dir, "rejects")):
        writer = (
            df.writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .outputMode("append")
        )
        queries.append(_trigger(writer, available_now).start(path))
    return queries


def read_events_sink(spark: SparkSession, events_dir: str) -> DataFrame:
    """Committed content of an events sink (the sink's log hides uncommitted files)."""
    return spark.read.schema(EVENT_SINK_SCHEMA).parquet(events_dir)


def add_feed_counts(spark: SparkSession, batch: DataFrame, batch_id: int, table: str) -> None:
    """Add the ``events`` and ``users`` of one micro-batch to the counts stored in ``table``.

    The counts of all feeds are replaced in one step, with the number of the batch beside them. So
    a batch that is replayed after a failure adds nothing if it had been added before.
    """
    notes = part_notes(spark, table)
    if notes and max(notes.values()) >= batch_id:
        return
    rows = batch.unionByName(read_feed_counts(spark, table)) if notes else batch
    counts = rows.groupBy("event", "local_day").agg(F.sum("events").alias("events"), F.sum("users").alias("users"))
    replace_parts(spark, table, counts, "event", {rule.event: batch_id for rule in BUILTIN_RULES})


def start_feed_counts(
    spark: SparkSession,
    source_dir: str,
    table: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
    max_bytes_per_trigger: int = STATEFUL_BATCH_BYTES,
) -> StreamingQuery:
    """Keep the table of events and distinct users per feed and local day up to date as the log arrives.

    The checkpointed state holds which users each feed and day has seen, so a micro-batch costs as
    much as its own rows and the small table of counts. Late rows update their own day whenever
    they arrive; nothing is dropped. Read the table with :func:`read_feed_counts`.
    """
    log = read_log_stream(spark, source_dir, max_bytes_per_trigger=max_bytes_per_trigger)
    events = routing.tracked_events(routing.route_events(log))
    events = events.select("event", local_day("event_ts").alias("local_day"), "user_id")
    # The shuffle that finds new users, named here so that both counts share it and files are read once.
    events = events.repartition("event", "local_day", "user_id")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    first_seen = events.dropDuplicates(["event", "local_day", "user_id"])
    changes = events.select("event", "local_day", one.alias("events"), none.alias("users")).unionByName(
        first_seen.select("event", "local_day", none.alias("events"), one.alias("users"))
    )
    writer = (
        changes.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: add_feed_counts(batch.sparkSession, batch, batch_id, table))
    )
    with state_on_disk(spark):
        return _trigger(writer, available_now).start()


def read_feed_counts(spark: SparkSession, table: str) -> DataFrame:
    """The stored counts: ``event, local_day, events, users``."""
    return read_parts(spark, table)


def start_dedupe(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
    max_bytes_per_trigger: int = STATEFUL_BATCH_BYTES,
) -> StreamingQuery:
    """Pass on each client event id's first arriving row; seen ids live in checkpointed state."""
    log = read_log_stream(spark, source_dir, max_bytes_per_trigger=max_bytes_per_trigger)
    writer = (
        log.dropDuplicates(["track_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    with state_on_disk(spark):
        return _trigger(writer, available_now).start(out_dir)


def read_log_sink(spark: SparkSession, out_dir: str) -> DataFrame:
    """Committed rows of a log-shaped sink (such as the dedupe output)."""
    return spark.read.schema(TRACK_LOG_SCHEMA).parquet(out_dir)
