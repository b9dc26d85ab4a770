"""Host telemetry: CPU, memory and service process counts per host sample.

Samples arrive about every 15 seconds per host; repeated samples (same host
and time) are identical copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.sources.tables import read_tables

CPU_COUNTERS = ["cpu_user", "cpu_nice", "cpu_system", "cpu_idle", "cpu_iowait", "cpu_irq", "cpu_softirq", "cpu_steal"]

# Configured services and their child-process limits.
SERVICES = [
    ("app.circ", 40),
    ("app.search", 30),
    ("app.actor", 30),
    ("app.cat", 15),
    ("app.storage", 20),
    ("app.pcrud", 25),
    ("app.settings", 10),
]


def distinct_samples(samples: DataFrame) -> DataFrame:
    return samples.dropDuplicates(["host", "ts"])


def _pct(part: Column, whole: Column) -> Column:
    return F.round(F.lit(100.0) * part / whole, 2)


def cpu_rows(samples: DataFrame) -> DataFrame:
    """Per sample after a host's first: user, idle, I/O wait and steal as percentages of all ticks.

    The previous sample comes from `lag` over each host's samples of one day
    ordered by time, so no task holds more than a host-day however busy a
    host is. A day's first sample takes the last sample of the host's
    previous day with samples, found from a per-day summary (one row per
    host and day). A negative difference (counter reset) or no ticks gives
    NULL percentages.
    """
    s = distinct_samples(samples).select("host", "ts", F.to_date("ts").alias("day"), *CPU_COUNTERS)
    reading = F.struct("ts", *CPU_COUNTERS)
    in_day = Window.partitionBy("host", "day").orderBy("ts")
    s = s.withColumn("prev", F.lag(reading).over(in_day))
    last_of_day = s.groupBy("host", "day").agg(F.max_by(reading, F.col("ts")).alias("last"))
    days = Window.partitionBy("host").orderBy("day")
    carry = last_of_day.select("host", "day", F.lag("last").over(days).alias("carried"))
    s = s.join(carry, ["host", "day"], "left").withColumn("prev", F.coalesce("prev", "carried"))
    diffs = s.where(F.col("prev").isNotNull()).select(
        "host", "ts", *[(F.col(c) - F.col(f"prev.{c}")).alias(c) for c in CPU_COUNTERS])
    total = sum((F.col(c) for c in CPU_COUNTERS[1:]), F.col(CPU_COUNTERS[0]))
    bad = F.greatest(*[(F.col(c) < 0) for c in CPU_COUNTERS]) | (total == 0)
    out = {k: F.when(~bad, _pct(F.col(c), total)) for k, c in
           [("user_pct", "cpu_user"), ("idle_pct", "cpu_idle"), ("iowait_pct", "cpu_iowait"),
            ("steal_pct", "cpu_steal")]}
    return diffs.select("host", "ts", *[v.cast("double").alias(k) for k, v in out.items()])


def cpu_utilisation(spark: SparkSession, location: str) -> DataFrame:
    """CPU user, idle, I/O wait and steal percentages between consecutive samples of each host."""
    return cpu_rows(read_tables(spark, location).host_samples)


CPU_UTILISATION_SQL = """
WITH s AS (SELECT DISTINCT host, ts, cpu_user, cpu_nice, cpu_system, cpu_idle, cpu_iowait, cpu_irq, cpu_softirq,
                  cpu_steal FROM host_samples),
d AS (SELECT host, ts, lag(ts) OVER w AS prev,
             cpu_user - lag(cpu_user) OVER w AS u, cpu_nice - lag(cpu_nice) OVER w AS n,
             cpu_system - lag(cpu_system) OVER w AS sy, cpu_idle - lag(cpu_idle) OVER w AS i,
             cpu_iowait - lag(cpu_iowait) OVER w AS io, cpu_irq - lag(cpu_irq) OVER w AS irq,
             cpu_softirq - lag(cpu_softirq) OVER w AS si, cpu_steal - lag(cpu_steal) OVER w AS st
      FROM s WINDOW w AS (PARTITION BY host ORDER BY ts)),
t AS (SELECT *, u + n + sy + i + io + irq + si + st AS total,
             (u < 0 OR n < 0 OR sy < 0 OR i < 0 OR io < 0 OR irq < 0 OR si < 0 OR st < 0) AS neg FROM d
      WHERE prev IS NOT NULL)
SELECT host, ts,
       CASE WHEN NOT neg AND total <> 0 THEN round(100.0 * u / total, 2) END AS user_pct,
       CASE WHEN NOT neg AND total <> 0 THEN round(100.0 * i / total, 2) END AS idle_pct,
       CASE WHEN NOT neg AND total <> 0 THEN round(100.0 * io / total, 2) END AS iowait_pct,
       CASE WHEN NOT neg AND total <> 0 THEN round(100.0 * st / total, 2) END AS steal_pct
FROM t
"""


def _meminfo(key: str) -> Column:
    return F.try_element_at(F.filter("meminfo", lambda e: e["key"] == key), F.lit(1))["kb"]


def memory_rows(samples: DataFrame) -> DataFrame:
    """Per sample with a positive MemTotal: free, buffer, cache and available memory as percentages."""
    s = distinct_samples(samples).select("host", "ts", _meminfo("MemTotal").alias("total_kb"),
                                         _meminfo("MemFree").alias("free"), _meminfo("Buffers").alias("buffers"),
                                         _meminfo("Cached").alias("cached"))
    s = s.where(F.col("total_kb") > 0)
    avail = F.col("free") + F.col("buffers") + F.col("cached")
    return s.select("host", "ts", "total_kb", avail.alias("available_kb"),
                    _pct(F.col("free"), F.col("total_kb")).alias("free_pct"),
                    _pct(F.col("buffers"), F.col("total_kb")).alias("buffers_pct"),
                    _pct(F.col("cached"), F.col("total_kb")).alias("cached_pct"),
                    _pct(avail, F.col("total_kb")).alias("available_pct"))


def memory_utilisation(spark: SparkSession, location: str) -> DataFrame:
    """Free, buffer, cache and available memory as percentages of total, per host sample."""
    return memory_rows(read_tables(spark, location).host_samples)


MEMORY_UTILISATION_SQL = """
WITH s AS (SELECT DISTINCT host, ts, meminfo FROM host_samples),
m AS (SELECT host, ts,
             list_filter(meminfo, lambda e: e.key = 'MemTotal')[1].kb AS total_kb,
             list_filter(meminfo, lambda e: e.key = 'MemFree')[1].kb AS free,
             list_filter(meminfo, lambda e: e.key = 'Buffers')[1].kb AS buffers,
             list_filter(meminfo, lambda e: e.key = 'Cached')[1].kb AS cached FROM s)
SELECT host, ts, total_kb, free + buffers + cached AS available_kb,
       round(100.0 * free / total_kb, 2) AS free_pct, round(100.0 * buffers / total_kb, 2) AS buffers_pct,
       round(100.0 * cached / total_kb, 2) AS cached_pct,
       round(100.0 * (free + buffers + cached) / total_kb, 2) AS available_pct
FROM m WHERE total_kb > 0
"""


def process_rows(samples: DataFrame, services=SERVICES) -> DataFrame:
    """One row per sample and configured service: listener and drone processes, and the child limit."""
    configured = F.array(*[F.struct(F.lit(n).alias("service"), F.lit(m).cast("bigint").alias("max_children"))
                           for n, m in services])
    s = distinct_samples(samples).select("host", "ts", "processes", F.inline(configured))

    def count_of(prefix):
        return F.size(F.filter("processes", lambda p: p == F.concat(F.lit(prefix + " ["), F.col("service"),
                                                                     F.lit("]")))).cast("bigint")

    return s.select("host", "ts", "service", count_of("Listener").alias("listeners"),
                    count_of("Drone").alias("drones"), "max_children")


def service_process_counts(spark: SparkSession, location: str) -> DataFrame:
    """Listener and drone counts per host sample and configured service, with its child limit."""
    return process_rows(read_tables(spark, location).host_samples)


SERVICE_PROCESS_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT host, ts, processes FROM host_samples),
svc(service, max_children) AS (VALUES ('app.circ', 40), ('app.search', 30), ('app.actor', 30), ('app.cat', 15),
                                      ('app.storage', 20), ('app.pcrud', 25), ('app.settings', 10))
SELECT s.host, s.ts, svc.service,
       len(list_filter(s.processes, lambda p: p = 'Listener [' || svc.service || ']')) AS listeners,
       len(list_filter(s.processes, lambda p: p = 'Drone [' || svc.service || ']')) AS drones,
       CAST(svc.max_children AS BIGINT) AS max_children
FROM s, svc
"""
