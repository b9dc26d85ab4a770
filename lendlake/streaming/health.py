"""Structured Streaming versions of the service-health and error-alert checks, with results kept in tables.

Log rows are read as a file stream. Beside the checkpoint lie three tables, all
partitioned by the day of the lines' own times:

    lines     key, time and host of every line, and the text where the check needs it
    partials  mergeable counts of these lines
    results   the check's current rows

Each micro-batch adds its lines, counts anew only the days that these fall in,
and rewrites only those days of the results that change. A line therefore
counts once, in the window of its own time, however late it arrives, and the
day it changes is written again. A replayed batch overwrites its own lines, and
the checkpoint records which files were consumed, so a restart loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.plans.monitoring import (
    DISCONNECT,
    NULL_CALL,
    STATS,
    alert_partials,
    disconnects_from,
    health_partials,
    merge_health,
    null_counts_from,
)
from lendlake.sinks.feeds import is_dir
from lendlake.sinks.paths import discard, fresh_dir, materialize
from lendlake.sources.logs import distinct_lines, syslog_marks
from lendlake.sources.tables import SCHEMAS

LINES, PARTIALS, RESULTS = "lines", "partials", "results"


def log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of log-row files.

    `source` is a folder that receives Parquet files of log rows, or a single
    Parquet file, whose folder is then watched for that name only.
    """
    reader = spark.readStream.schema(SCHEMAS["service_logs"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_dir(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        reader, source = reader.option("pathGlobFilter", name), folder
    return reader.parquet(source)


def _table(checkpoint: str, name: str) -> str:
    return f"{checkpoint.rstrip('/')}-{name}"


def _put(rows: DataFrame, checkpoint: str, name: str, *partitions: str) -> None:
    """Replace the partitions that `rows` fall in, and no others."""
    (rows.repartition(*partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions)
     .parquet(_table(checkpoint, name)))


def _day(ts: str) -> Column:
    return F.date_format(ts, "yyyy-MM-dd").alias("in_day")


def update_results(spark: SparkSession, checkpoint: str, rows: DataFrame) -> None:
    """Make the stored results equal `rows` (with in_day), rewriting only the days where they differ."""
    def digests(df: DataFrame) -> DataFrame:
        content = F.xxhash64(*sorted(set(df.columns) - {"in_day"}))
        return df.groupBy("in_day").agg(F.count("*").alias("n"), F.bit_xor(content).alias("content"))

    if is_dir(spark, _table(checkpoint, RESULTS)):
        stored = spark.read.schema(rows.schema).parquet(_table(checkpoint, RESULTS))
        changed, path = materialize(digests(rows).join(digests(stored), ["in_day", "n", "content"], "left_anti").select("in_day"), "days")
        _put(rows.join(changed, "in_day", "left_semi"), checkpoint, RESULTS, "in_day")
        discard(spark, path)
    else:
        _put(rows, checkpoint, RESULTS, "in_day")


def _consume(stream: DataFrame, phrases: tuple[str, ...], checkpoint: str, partials: Callable[[DataFrame], DataFrame],
             time: str, results: Callable[[DataFrame], DataFrame]) -> None:
    """Drive the stream to the end of the available input and keep the results up to date.

    `partials` counts lines, with their hour or minute in `time`; `results` turns
    the counts of all days into the check's rows.
    """
    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marks = syslog_marks(batch, phrases).withColumns({"in_day": _day("ts"), "batch": F.lit(batch_id)})
        marks, path = materialize(marks, "log-batch")
        if marks.isEmpty():
            return
        _put(marks, checkpoint, LINES, "in_day", "batch")
        lines = spark.read.schema(marks.schema).parquet(_table(checkpoint, LINES))
        touched = lines.join(F.broadcast(marks.select("in_day").distinct()), "in_day", "left_semi")  # one row a day
        counts = partials(distinct_lines(touched)).withColumn("in_day", _day(time))
        _put(counts, checkpoint, PARTIALS, "in_day")
        known = spark.read.schema(counts.schema).parquet(_table(checkpoint, PARTIALS))
        update_results(spark, checkpoint, results(known))
        discard(spark, path)

    query = (stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _current(spark: SparkSession, checkpoint: str, schema: str) -> DataFrame:
    path = _table(checkpoint, RESULTS)
    return spark.read.schema(schema).parquet(path).drop("in_day") if is_dir(spark, path) else spark.createDataFrame([], schema)


def current_service_health(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The stored service health over the lines consumed so far; empty before the first batch."""
    return _current(spark, checkpoint, "host string, hour timestamp_ntz, lines bigint, max_drone_pct int, status int")


def stream_service_health(spark: SparkSession, location: str, checkpoint: str | None = None, source: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Service health kept current as log rows arrive; returns the result after consuming what is available.

    `source` defaults to the `service_logs` table under `location`. Pass the
    same `checkpoint` on the next run to resume.
    """
    checkpoint = checkpoint or f"{fresh_dir(spark, 'stream_service_health')}/checkpoint"
    source = source or f"{location.rstrip('/')}/service_logs.parquet"
    _consume(log_stream(spark, source, max_files_per_trigger), (STATS,), checkpoint, health_partials, "hour",
             lambda partials: merge_health(partials).withColumn("in_day", _day("hour")))
    return current_service_health(spark, checkpoint)


def error_alerts_from(partials: DataFrame, minutes: int = 5, null_warn: int = 5, null_crit: int = 10,
                      disconnect_warn: int = 12, disconnect_crit: int = 20) -> DataFrame:
    """Both alert checks as one table: (check, window_start, window_end, count, status)."""
    nulls = null_counts_from(partials, minutes, null_warn, null_crit).select(
        F.lit("null_calls").alias("check"),
        (F.col("minute") - F.expr(f"INTERVAL {int(minutes)} MINUTES")).alias("window_start"),
        (F.col("minute") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
        F.col("null_count").alias("count"), "status")
    disconnects = disconnects_from(partials, disconnect_warn, disconnect_crit).select(
        F.lit("disconnects").alias("check"), F.col("hour").alias("window_start"),
        (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), F.col("disconnect_count").alias("count"),
        "status")
    return nulls.unionByName(disconnects)


def current_error_alerts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The stored rows of both alert checks over the lines consumed so far; empty before the first batch."""
    return _current(spark, checkpoint, "check string, window_start timestamp_ntz, window_end timestamp_ntz, count bigint, status int")


def stream_error_alerts(spark: SparkSession, location: str, checkpoint: str | None = None, source: str | None = None,
                        minutes: int = 5, max_files_per_trigger: int | None = None) -> DataFrame:
    """Gateway NULL and disconnect alerts kept current as log rows arrive; parameters as in `stream_service_health`."""
    checkpoint = checkpoint or f"{fresh_dir(spark, 'stream_error_alerts')}/checkpoint"
    source = source or f"{location.rstrip('/')}/service_logs.parquet"
    _consume(log_stream(spark, source, max_files_per_trigger), (NULL_CALL, DISCONNECT), checkpoint, alert_partials, "minute",
             lambda partials: error_alerts_from(partials, minutes).withColumn("in_day", _day("window_start")))
    return current_error_alerts(spark, checkpoint)


def batch_error_alerts(lines: DataFrame, minutes: int = 5) -> DataFrame:
    """The batch form of `stream_error_alerts` over syslog lines."""
    return error_alerts_from(alert_partials(lines), minutes)
