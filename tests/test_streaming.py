"""Streaming checks equal their batch forms, across a stop and restart with repeated rows."""

import glob

from pyspark.sql import functions as F

from lendlake.plans import monitoring
from lendlake.sources.logs import syslog_lines
from lendlake.sources.tables import read_tables
from lendlake.streaming import health


def test_stream_equals_batch_over_a_table(spark, data_root):
    location = f"{data_root}/odd"
    assert set(health.stream_service_health(spark, location).collect()) == set(
        monitoring.service_health(spark, location).collect())
    lines = syslog_lines(read_tables(spark, location).service_logs)
    assert set(health.stream_error_alerts(spark, location).collect()) == set(
        health.batch_error_alerts(lines).collect())


def test_restart_neither_loses_nor_double_counts(spark, data_root, scratch_dir):
    location = f"{data_root}/sf0.001"
    logs = spark.read.parquet(f"{location}/service_logs.parquet")
    source, checkpoint = f"{scratch_dir}/in", f"{scratch_dir}/ck"
    early = F.col("file") < "2024/11/06"
    logs.where(early).write.parquet(f"{source}/part=1")
    first = health.stream_service_health(spark, location, checkpoint, source)
    assert first.count() > 0
    # the second delivery repeats some already-counted rows, as re-sent log files do
    logs.where(~early).unionByName(logs.where(early).limit(40)).write.parquet(f"{source}/part=2")
    again = health.stream_service_health(spark, location, checkpoint, source, max_files_per_trigger=1)
    assert set(again.collect()) == set(monitoring.service_health(spark, location).collect())


def test_lines_that_arrive_late_count_and_results_can_be_read_in_between(spark, data_root, scratch_dir):
    location = f"{data_root}/sf0.001"
    logs = spark.read.parquet(f"{location}/service_logs.parquet")
    source, checkpoint = f"{scratch_dir}/late-in", f"{scratch_dir}/late-ck"
    assert health.current_error_alerts(spark, checkpoint).count() == 0
    files = sorted(r.file for r in logs.select("file").distinct().collect())
    middle = files[len(files) // 2]
    logs.where(F.col("file") >= middle).write.parquet(f"{source}/part=1")
    health.stream_error_alerts(spark, location, checkpoint, source)
    newest = syslog_lines(logs.where(F.col("file") >= middle))
    assert set(health.current_error_alerts(spark, checkpoint).collect()) == set(health.batch_error_alerts(newest).collect())
    logs.where(F.col("file") < middle).write.parquet(f"{source}/part=2")
    assert set(health.stream_error_alerts(spark, location, checkpoint, source).collect()) == set(
        health.batch_error_alerts(syslog_lines(logs)).collect())


def test_a_batch_rewrites_only_the_days_it_changes(spark, scratch_dir):
    """Made-up stats lines; the last delivery has one line of an old day and one seen before."""
    source, checkpoint = f"{scratch_dir}/in", f"{scratch_dir}/ck"

    def deliver(part, *lines):
        rows = [("a.log", n, f"2024-11-{time} app001 {text}") for n, time, text in lines]
        spark.createDataFrame(rows, "file string, line_no bigint, line string").write.parquet(f"{source}/part={part}")
        return health.stream_service_health(spark, "unused", checkpoint, source)

    def written():
        return {path.split("in_day=")[1] for path in glob.glob(f"{checkpoint}-results/in_day=*/part-*")}

    stats = "SERVICE (app.circ) : listener count: 1, drone count: {}/40"
    deliver(1, (1, "01 23:00:00", stats.format(4)), (2, "03 00:00:00", stats.format(4)))
    before = written()
    rows = deliver(2, (3, "03 00:30:00", stats.format(39)), (1, "01 23:00:00", stats.format(4))).where("lines > 0")
    assert [(r.hour.day, r.lines, r.status) for r in rows.sort("hour").collect()] == [(1, 1, 0), (3, 2, 2)]
    assert len(before) == 3 and {path.split("/")[0] for path in before ^ written()} == {"2024-11-03"}
