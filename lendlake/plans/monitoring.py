"""Log checks: ingest, request tracing, error-rate alerts, service health, notification backlog.

Statuses are 0 (OK), 1 (WARN) and 2 (CRIT), one row per checked window, over
all hosts and all time. Time grids (every minute or hour from the first to the
last log line) are generated from the data's own bounds; their size depends on
the time span covered, not on log volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import hour_start, minute_start
from lendlake.sinks.paths import discard, fresh_dir, materialize
from lendlake.sources.logs import TRACE_PATTERN, distinct_lines, parse_lines, syslog_lines
from lendlake.sources.tables import read_tables

EVENT_COLUMNS = ["file", "line_no", "ts", "host", "service", "level", "pid", "trace", "message", "line"]

#: What the error alerts and the service health check look for in a line.
NULL_CALL, DISCONNECT, STATS = "Returning NULL", "IS NOT CONNECTED TO THE NETWORK", "count: "


def status(count: Column, warn, crit, inclusive: bool = True) -> Column:
    """0, 1 or 2 by two thresholds, inclusive (`>=`) or exclusive (`>`)."""
    if inclusive:
        return F.when(count >= crit, 2).when(count >= warn, 1).otherwise(0).cast("int")
    return F.when(count > crit, 2).when(count > warn, 1).otherwise(0).cast("int")


def log_rows(spark: SparkSession, location: str, logs: DataFrame | None) -> DataFrame:
    """`logs` (file, line_no, line), such as lines loaded from raw files, or else the `service_logs` table."""
    return read_tables(spark, location).service_logs if logs is None else logs


# ---------------------------------------------------------------- ingest


def ingest_logs(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, quarantine): parsed lines of a known layout, and the lines that fit none."""
    parsed = parse_lines(logs)
    events = parsed.where(F.col("layout").isNotNull()).select(*EVENT_COLUMNS)
    quarantine = parsed.where(F.col("layout").isNull()).select("file", "line_no", "line")
    return events, quarantine


def log_ingest(spark: SparkSession, location: str, output_path: str | None = None, logs: DataFrame | None = None) -> DataFrame:
    """Parse raw service log lines into typed events, written partitioned by day.

    Events go to `<output>/events` partitioned by `day`, unparsable lines to
    `<output>/quarantine`; the written events are returned. The rows are
    rebalanced by day: small days fill one file each, and adaptive execution
    splits a busy day over many tasks.
    """
    events, quarantine = ingest_logs(log_rows(spark, location, logs))
    target = output_path or fresh_dir(spark, "log_ingest")
    written = events.withColumn("day", F.to_date("ts"))
    (written.hint("rebalance", "day")
     .write.mode("overwrite").partitionBy("day").parquet(f"{target}/events"))
    quarantine.write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.schema(written.schema).parquet(f"{target}/events").select(*EVENT_COLUMNS)


def log_quarantine(spark: SparkSession, location: str, logs: DataFrame | None = None) -> DataFrame:
    """Log lines that fit no known layout: (file, line_no, line)."""
    return ingest_logs(log_rows(spark, location, logs))[1]


# ---------------------------------------------------------------- time grids


def _grid(bounds: DataFrame, step: str) -> DataFrame:
    """Every instant from `lo` to `hi` (one-row frame) by `step`, as column `at`."""
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {step}"))).alias("at"))


def alert_partials(lines: DataFrame) -> DataFrame:
    """Mergeable per-minute counts: (minute, null_calls, disconnects, lines) over syslog lines."""
    return lines.groupBy(minute_start("ts").alias("minute")).agg(
        F.count_if(F.col("line").contains(NULL_CALL)).cast("bigint").alias("null_calls"),
        F.count_if(F.col("line").contains(DISCONNECT)).cast("bigint").alias("disconnects"),
        F.count(F.lit(1)).cast("bigint").alias("lines"))


def null_counts_from(per_minute: DataFrame, minutes: int = 5, warn: int = 5, crit: int = 10) -> DataFrame:
    """(minute, null_count, status) from per-minute counts (columns minute, null_calls).

    Each minute's count is spread to the `minutes + 1` windows it belongs to,
    then summed per window, so no window function has to see all rows.
    """
    per_min = (per_minute.groupBy(F.col("minute").alias("m")).agg(F.sum("null_calls").alias("n"))
               .where(F.col("n") > 0))
    spread = per_min.select(
        F.explode(F.sequence(F.col("m"), F.col("m") + F.expr(f"INTERVAL {int(minutes)} MINUTES"),
                             F.expr("INTERVAL 1 MINUTE"))).alias("minute"), "n")
    sums = spread.groupBy("minute").agg(F.sum("n").alias("null_count"))
    bounds = per_min.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    grid = _grid(bounds, "1 MINUTE").withColumnRenamed("at", "minute")
    out = grid.join(sums, "minute", "left").withColumn(
        "null_count", F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint"))
    return out.select("minute", "null_count", status(F.col("null_count"), warn, crit).alias("status"))


def gateway_null_counts(lines: DataFrame, minutes: int = 5, warn: int = 5, crit: int = 10) -> DataFrame:
    """(minute, null_count, status) over syslog lines with their own timestamps."""
    return null_counts_from(alert_partials(lines), minutes, warn, crit)


def gateway_null_alerts(spark: SparkSession, location: str, minutes: int = 5, warn: int = 5,
                        crit: int = 10, logs: DataFrame | None = None) -> DataFrame:
    """Sliding count of gateway calls that returned NULL, with WARN and CRIT per minute."""
    return gateway_null_counts(syslog_lines(log_rows(spark, location, logs), (NULL_CALL,)), minutes, warn, crit)


def disconnects_from(per_minute: DataFrame, warn: int = 12, crit: int = 20) -> DataFrame:
    """(hour, disconnect_count, status) for every hour between the first and last syslog line."""
    per_hour = per_minute.groupBy(hour_start("minute").alias("hour")).agg(
        F.sum("disconnects").alias("n"))
    bounds = per_hour.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    grid = _grid(bounds, "1 HOUR").withColumnRenamed("at", "hour")
    out = grid.join(per_hour, "hour", "left").withColumn(
        "disconnect_count", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    return out.select("hour", "disconnect_count", status(F.col("disconnect_count"), warn, crit).alias("status"))


def disconnect_counts(lines: DataFrame, warn: int = 12, crit: int = 20) -> DataFrame:
    """(hour, disconnect_count, status) over syslog lines with their own timestamps."""
    return disconnects_from(alert_partials(lines), warn, crit)


def disconnect_alerts(spark: SparkSession, location: str, warn: int = 12, crit: int = 20, logs: DataFrame | None = None) -> DataFrame:
    """Hourly count of network-disconnect reports, with WARN and CRIT status."""
    return disconnect_counts(syslog_lines(log_rows(spark, location, logs), (DISCONNECT,)), warn, crit)


def top_error_host(spark: SparkSession, location: str, pattern: str = NULL_CALL, logs: DataFrame | None = None) -> DataFrame:
    """Per hour, the host with the most lines containing `pattern` (ties: greatest name) and its count."""
    lines = syslog_lines(log_rows(spark, location, logs).where(F.col("line").contains(pattern)), ())
    per = lines.groupBy(hour_start("ts").alias("hour"), "host").agg(F.count(F.lit(1)).alias("n"))
    best = per.groupBy("hour").agg(F.max(F.struct("n", "host")).alias("b"))
    return best.select("hour", F.col("b.host").alias("host"), F.col("b.n").cast("bigint").alias("line_count"))


def errors_by_source(spark: SparkSession, location: str, levels: tuple[str, ...] = ("ERR",), logs: DataFrame | None = None) -> DataFrame:
    """Trace lines of the given levels by the place in the code that logged them, with first and last time.

    A fault stays one row however its text varies. Columns: service, module,
    code_line, errors, traces (different trace numbers), first_time, last_time,
    and first_message, that of the earliest line (ties: lowest file, then line).
    """
    rows = log_rows(spark, location, logs)
    level = F.trim(F.regexp_extract("line", TRACE_PATTERN, 3))
    events = parse_lines(rows.where(level.isin(list(levels)))).where(F.col("layout") == "trace")
    place = [F.regexp_extract("line", TRACE_PATTERN, 5).alias("module"),
             F.regexp_extract("line", TRACE_PATTERN, 6).try_cast("bigint").alias("code_line")]
    return events.select("service", *place, "trace", "ts", "file", "line_no", "message").groupBy("service", "module", "code_line").agg(
        F.count("*").alias("errors"), F.count_distinct("trace").alias("traces"), F.min("ts").alias("first_time"), F.max("ts").alias("last_time"),
        F.min(F.struct("ts", "file", "line_no", "message"))["message"].alias("first_message"))


ERRORS_BY_SOURCE_SQL = r"""
WITH l AS (SELECT DISTINCT file, line_no, line,
             regexp_extract(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] (\S+) \[([^:\]]*):(\d+):([^:\]]*):([^:\]]*):(\d+)\] (.*)$',
               ['ts', 'service', 'level', 'pid', 'module', 'code_line', 'trace', 'message']) AS f FROM service_logs),
e AS (SELECT file, line_no, f, try_cast(f.ts AS TIMESTAMP) AS ts FROM l WHERE trim(f.level) = 'ERR' AND try_cast(f.ts AS TIMESTAMP) IS NOT NULL)
SELECT f.service, f.module, try_cast(f.code_line AS BIGINT) AS code_line, count(*) AS errors, count(DISTINCT f.trace) AS traces,
       min(ts) AS first_time, max(ts) AS last_time, first(f.message ORDER BY ts, file, line_no) AS first_message
FROM e GROUP BY ALL
"""


# ---------------------------------------------------------------- service health


def stats_line_status(lines: DataFrame) -> DataFrame:
    """Stats lines (`count: `) with (host, hour, drone_pct, line_status)."""
    c = F.col("line")
    stats = lines.where(c.contains(STATS))
    d = F.regexp_extract(c, r"drone count: (\d+)/(\d+)", 1).try_cast("bigint")
    m = F.regexp_extract(c, r"drone count: (\d+)/(\d+)", 2).try_cast("bigint")
    has_drones = c.contains("SERVICE") & (m > 0)
    zero = c.contains("listener count: 0") | c.contains("master count: 0") | c.contains("controller count: 0")
    drone_status = F.when(has_drones & (d * 10 >= m * 9), 2).when(has_drones & (d * 4 >= m * 3), 1).otherwise(0)
    line_status = F.greatest(F.when(zero, 2).otherwise(0), drone_status)
    pct = F.when(has_drones, F.ceil(F.lit(100) * d / m).cast("int"))
    return stats.select("host", hour_start("ts").alias("hour"), pct.alias("drone_pct"),
                        line_status.cast("int").alias("line_status"))


def health_partials(lines: DataFrame) -> DataFrame:
    """Mergeable per-(host, hour) health aggregates, plus one `host = NULL` row per hour with any line.

    Partials from separate slices of the log merge by `merge_health` into the
    same result as one pass over all lines.
    """
    stats = stats_line_status(lines)
    per = stats.groupBy("host", "hour").agg(F.count(F.lit(1)).alias("lines"), F.max("drone_pct").alias("max_drone_pct"),
                                            F.max("line_status").alias("worst"))
    hours = lines.select(hour_start("ts").alias("hour")).distinct().select(
        F.lit(None).cast("string").alias("host"), "hour", F.lit(0).cast("bigint").alias("lines"),
        F.lit(None).cast("int").alias("max_drone_pct"), F.lit(None).cast("int").alias("worst"))
    return per.select("host", "hour", F.col("lines").cast("bigint").alias("lines"), "max_drone_pct",
                      "worst").unionByName(hours)


def merge_health(partials: DataFrame) -> DataFrame:
    """(host, hour, lines, max_drone_pct, status) for every stats host and every hour of the log span.

    Hours run from the first to the last hour holding any syslog line; each
    host with a stats line gets every hour, and an hour without stats lines
    warns.
    """
    per = (partials.where(F.col("host").isNotNull()).groupBy("host", "hour")
           .agg(F.sum("lines").alias("lines"), F.max("max_drone_pct").alias("max_drone_pct"),
                F.max("worst").alias("worst")))
    first = partials.select(F.min("hour")).scalar()
    last = partials.select(F.max("hour")).scalar()
    grid = per.select("host").distinct().select(
        "host", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    out = grid.join(per, ["host", "hour"], "left")
    n = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    return out.select("host", "hour", n.alias("lines"), F.col("max_drone_pct").cast("int").alias("max_drone_pct"),
                      F.when(n == 0, 1).otherwise(F.col("worst")).cast("int").alias("status"))


def health_by_hour(lines: DataFrame) -> DataFrame:
    """Service health per host and hour over syslog lines."""
    return merge_health(health_partials(lines))


def service_health(spark: SparkSession, location: str, logs: DataFrame | None = None) -> DataFrame:
    """Per host and hour, the worst service-health status; hours without stats lines warn."""
    return health_by_hour(syslog_lines(log_rows(spark, location, logs), (STATS,)))


# ---------------------------------------------------------------- request tracing


def _trace_terms(follow_pid: bool, follow_auth: bool, follow_trace: bool) -> Column:
    """Terms a kept line teaches: its pid, its first 32-hex run and its trace id."""
    c = F.col("line")
    bracket = F.regexp_extract(c, r"^\[[^\]]*\] \S+ \[([^\]]*)\]", 1)
    pid = F.regexp_extract(bracket, r"^[^:]*:(\d+)", 1)
    trace = F.regexp_extract(bracket, r"(\d+)[^0-9]*$", 1)
    token = F.regexp_extract(c, r"[0-9a-f]{32}", 0)
    terms = []
    if follow_pid:
        terms.append(pid)
    if follow_auth:
        terms.append(token)
    if follow_trace:
        terms.append(trace)
    if not terms:
        return F.array().cast("array<string>")
    return F.filter(F.array_distinct(F.array(*terms)), lambda x: x != "")


def _runs() -> Column:
    """Maximal runs of digits and runs of 32 or more 0-9a-f characters in the line, each once."""
    c = F.col("line")
    return F.array_distinct(F.concat(F.regexp_extract_all(c, F.lit(r"[0-9]+"), 0),
                                     F.regexp_extract_all(c, F.lit(r"[0-9a-f]{32,}"), 0)))


def _run_substrings(max_digits: Column) -> Column:
    """Every substring of `run` a learned term could equal.

    A pid or trace term is all digits, so it can only occur inside a maximal
    run of digits; a token is 32 characters of 0-9a-f, so it can only occur
    inside a run of such characters. Listing a digit run's substrings up to
    the longest possible numeric term, and a hex run's 32-character windows,
    turns substring matching into an exact equality join.
    """
    r = F.col("run")
    no_ints = F.array().cast("array<int>")
    is_digits = r.rlike("^[0-9]+$")
    upto = F.least(F.length(r), max_digits)
    digit_subs = F.flatten(F.transform(
        F.when(is_digits & (upto >= 1), F.sequence(F.lit(1), upto)).otherwise(no_ints),
        lambda n: F.transform(F.sequence(F.lit(1), F.length(r) - n + 1), lambda i: F.substring(r, i, n))))
    windows = F.transform(
        F.when(F.length(r) >= 32, F.sequence(F.lit(1), F.length(r) - 31)).otherwise(no_ints),
        lambda i: F.substring(r, i, 32))
    return F.array_distinct(F.concat(digit_subs, windows))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def trace_lines(logs: DataFrame, search: str = "authtoken=", errors: bool = False, follow_pid: bool = True,
                follow_auth: bool = True, follow_trace: bool = True,
                whole_tokens: bool = False) -> DataFrame:
    """Lines matching `search`, and transitively lines sharing a term learned from an earlier kept line.

    The result equals one sequential pass over the lines ordered by file
    name then line number: a line is kept when it contains an active term as
    a plain substring, and a kept line's pid, first 32-hex token and trace id
    become active for later lines only. It is computed as a fixpoint: each
    round learns every term's earliest kept position, then keeps the lines
    holding a term learned before them, until the kept set stops growing.
    Each round writes its new terms and new lines once to the checkpoint
    folder; the kept set and the learned terms are unions of those tables,
    so lineage stays one round deep. Only the written result outlasts the call.
    """
    paths: list[str] = []

    def written(df: DataFrame, tag: str) -> DataFrame:
        table, path = materialize(df, tag)
        paths.append(path)
        return table

    lines = written(distinct_lines(logs).select("file", "line_no", "line"), "trace-lines")
    pos = F.struct("file", "line_no")
    seed = F.col("line").contains(search)
    if errors:
        seed = seed | F.col("line").contains("[ERR")
    taught = written(lines.select("file", "line_no", F.explode(
        _trace_terms(follow_pid, follow_auth, follow_trace)).alias("term")), "trace-terms")
    possible = taught.select("term").distinct()
    longest = (taught.where(F.col("term").rlike("^[0-9]+$"))
               .select(F.coalesce(F.max(F.length("term")), F.lit(0))).scalar())
    runs = lines.select("file", "line_no", F.explode(_runs()).alias("run"))
    if whole_tokens:
        run_terms = runs.select("run", F.col("run").alias("term")).distinct().join(possible, "term", "left_semi")
    else:
        run_terms = (runs.select("run").distinct().withColumn("k", longest)
                     .select("run", F.explode(_run_substrings(F.col("k"))).alias("term"))
                     .join(possible, "term", "left_semi"))
    cands = runs.join(run_terms, "run", "inner").select("file", "line_no", "term").distinct()
    cands = written(cands, "trace-candidates")
    fresh = written(lines.where(seed).select("file", "line_no"), "trace-kept")
    kept_parts = [fresh]
    changed_parts: list[DataFrame] = []
    while True:
        taught_now = (taught.join(fresh, ["file", "line_no"], "left_semi")
                      .groupBy("term").agg(F.min(pos).alias("since_now")))
        if changed_parts:
            learned = _union(changed_parts).groupBy("term").agg(F.min("since").alias("since"))
            taught_now = (taught_now.join(learned, "term", "left")
                          .where(F.col("since").isNull() | (F.col("since_now") < F.col("since"))))
        changed = written(taught_now.select("term", F.col("since_now").alias("since")), "trace-terms")
        changed_parts.append(changed)
        reached = (cands.join(changed, "term", "inner").where(pos > F.col("since"))
                   .select("file", "line_no").distinct().join(_union(kept_parts), ["file", "line_no"], "left_anti"))
        fresh = written(reached, "trace-kept")
        if fresh.isEmpty():
            result, _ = materialize(lines.join(_union(kept_parts), ["file", "line_no"], "left_semi"), "trace-result")
            discard(logs.sparkSession, *paths)
            return result
        kept_parts.append(fresh)


def trace_logs(spark: SparkSession, location: str, search: str = "authtoken=", errors: bool = False,
               follow_pid: bool = True, follow_auth: bool = True, follow_trace: bool = True,
               whole_tokens: bool = False, first_file: str | None = None, last_file: str | None = None,
               logs: DataFrame | None = None) -> DataFrame:
    """Follow requests through the service logs; one row per kept line: (file, line_no, line).

    `first_file` and `last_file` restrict the search to log files whose names
    lie between them, both included.
    """
    logs = log_rows(spark, location, logs)
    if first_file is not None:
        logs = logs.where(F.col("file") >= first_file)
    if last_file is not None:
        logs = logs.where(F.col("file") <= last_file)
    return trace_lines(logs, search, errors, follow_pid, follow_auth,
                       follow_trace, whole_tokens=whole_tokens)


# ---------------------------------------------------------------- notification events


def failed_trigger_events(spark: SparkSession, location: str) -> DataFrame:
    """Per day with events, the definitions with failing events (state error or error output)."""
    ev = read_tables(spark, location).trigger_events
    failing = (F.col("state") == "error") | F.col("error_output").isNotNull()
    per = ev.groupBy(F.to_date("add_time").alias("day")).agg(
        F.count_distinct(F.when(failing, F.col("event_def"))).alias("def_count"),
        F.sort_array(F.collect_set(F.when(failing, F.col("event_def_name")))).alias("def_names"))
    return per.select("day", F.col("def_count").cast("bigint").alias("def_count"), "def_names",
                      status(F.col("def_count"), 1, 1).alias("status"))


FAILED_TRIGGER_EVENTS_SQL = """
SELECT CAST(add_time AS DATE) AS day,
       count(DISTINCT event_def) FILTER (WHERE state = 'error' OR error_output IS NOT NULL) AS def_count,
       coalesce(list_sort(list_distinct(list(event_def_name) FILTER (WHERE state = 'error' OR error_output IS NOT NULL))),
                []) AS def_names,
       CASE WHEN count(DISTINCT event_def) FILTER (WHERE state = 'error' OR error_output IS NOT NULL) >= 1 THEN 2
            ELSE 0 END AS status
FROM trigger_events GROUP BY 1
"""


def pending_backlog(spark: SparkSession, location: str, warn: int = 900000, crit: int = 1000000) -> DataFrame:
    """Size of the pending notification backlog, with exclusive WARN and CRIT thresholds."""
    ev = read_tables(spark, location).trigger_events
    n = ev.agg(F.count_if(F.col("state") == "pending").cast("bigint").alias("pending_count"))
    return n.select("pending_count", status(F.col("pending_count"), warn, crit, inclusive=False).alias("status"))


PENDING_BACKLOG_SQL = """
SELECT count(*) FILTER (WHERE state = 'pending') AS pending_count,
       CASE WHEN count(*) FILTER (WHERE state = 'pending') > 1000000 THEN 2
            WHEN count(*) FILTER (WHERE state = 'pending') > 900000 THEN 1 ELSE 0 END AS status
FROM trigger_events
"""


# ---------------------------------------------------------------- SQL statements of what the jobs return

# Distinct syslog-layout lines with their own time and host.
SYSLOG_LINES_SQL = r"""(SELECT * FROM (
  SELECT file, line_no, line,
         TRY_CAST(regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) (\S+) (.*)$', 1) AS TIMESTAMP) AS ts,
         regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) (\S+) (.*)$', 2) AS host
  FROM (SELECT DISTINCT file, line_no, line FROM service_logs)) WHERE ts IS NOT NULL)"""

GATEWAY_NULL_ALERTS_SQL = f"""
WITH pm AS (SELECT date_trunc('minute', ts) AS m, count(*) AS n FROM {SYSLOG_LINES_SQL}
            WHERE contains(line, 'Returning NULL') GROUP BY 1),
g AS (SELECT unnest(generate_series((SELECT min(m) FROM pm), (SELECT max(m) FROM pm), INTERVAL 1 MINUTE)) AS minute)
SELECT g.minute, CAST(coalesce(sum(pm.n), 0) AS BIGINT) AS null_count,
       CASE WHEN coalesce(sum(pm.n), 0) >= 10 THEN 2 WHEN coalesce(sum(pm.n), 0) >= 5 THEN 1 ELSE 0 END AS status
FROM g LEFT JOIN pm ON pm.m >= g.minute - INTERVAL 5 MINUTE AND pm.m <= g.minute
GROUP BY g.minute
"""

DISCONNECT_ALERTS_SQL = f"""
WITH ph AS (SELECT date_trunc('hour', ts) AS h, count(*) FILTER (WHERE contains(line, 'IS NOT CONNECTED TO THE NETWORK'))
              AS n FROM {SYSLOG_LINES_SQL} GROUP BY 1),
g AS (SELECT unnest(generate_series((SELECT min(h) FROM ph), (SELECT max(h) FROM ph), INTERVAL 1 HOUR)) AS hour)
SELECT g.hour, coalesce(ph.n, 0) AS disconnect_count,
       CASE WHEN coalesce(ph.n, 0) >= 20 THEN 2 WHEN coalesce(ph.n, 0) >= 12 THEN 1 ELSE 0 END AS status
FROM g LEFT JOIN ph ON ph.h = g.hour
"""

TOP_ERROR_HOST_SQL = f"""
WITH c AS (SELECT date_trunc('hour', ts) AS hour, host, count(*) AS n FROM {SYSLOG_LINES_SQL}
           WHERE contains(line, 'Returning NULL') GROUP BY 1, 2)
SELECT hour, arg_max(host, (n, host)) AS host, max(n) AS line_count FROM c GROUP BY hour
"""

SERVICE_HEALTH_SQL = rf"""
WITH l AS {SYSLOG_LINES_SQL},
st AS (SELECT host, date_trunc('hour', ts) AS hour,
              TRY_CAST(regexp_extract(line, 'drone count: (\d+)/(\d+)', 1) AS BIGINT) AS d,
              TRY_CAST(regexp_extract(line, 'drone count: (\d+)/(\d+)', 2) AS BIGINT) AS m,
              contains(line, 'SERVICE') AS svc,
              contains(line, 'listener count: 0') OR contains(line, 'master count: 0')
                OR contains(line, 'controller count: 0') AS zero
       FROM l WHERE contains(line, 'count: ')),
sc AS (SELECT host, hour,
              CASE WHEN svc AND m > 0 THEN CAST(ceil(100.0 * d / m) AS INTEGER) END AS pct,
              greatest(CASE WHEN zero THEN 2 ELSE 0 END,
                       CASE WHEN svc AND m > 0 AND d * 10 >= m * 9 THEN 2
                            WHEN svc AND m > 0 AND d * 4 >= m * 3 THEN 1 ELSE 0 END) AS s FROM st),
g AS (SELECT h.host, unnest(generate_series((SELECT min(date_trunc('hour', ts)) FROM l),
                                            (SELECT max(date_trunc('hour', ts)) FROM l), INTERVAL 1 HOUR)) AS hour
      FROM (SELECT DISTINCT host FROM sc) h)
SELECT g.host, g.hour, count(sc.host) AS lines, max(sc.pct) AS max_drone_pct,
       CASE WHEN count(sc.host) = 0 THEN 1 ELSE max(sc.s) END AS status
FROM g LEFT JOIN sc ON sc.host = g.host AND sc.hour = g.hour
GROUP BY g.host, g.hour
"""
