"""Log jobs: request tracing against a sequential pass, ingest layouts, alert windows."""

import os
import re

import duckdb
import pytest

from lendlake.plans import monitoring, snapshot
from lendlake.sinks.versions import publish
from lendlake.sources.logs import load_log_files, loaded_lines, parse_lines
from tests.helpers import write_tables


def _sequential_trace(rows, search, errors):
    """The definition itself: one pass in (file, line_no) order, learning terms from kept lines."""
    terms = [search] + (["[ERR"] if errors else [])
    kept = set()
    for file, line_no, line in rows:
        if any(t in line for t in terms):
            kept.add((file, line_no, line))
            learned = []
            bracket = re.match(r"^\[[^\]]*\] \S+ \[([^\]]*)\]", line)
            if bracket:
                pid = re.match(r"^[^:]*:(\d+)", bracket.group(1))
                trace = re.search(r"(\d+)[^0-9]*$", bracket.group(1))
                learned += [m.group(1) for m in (pid, trace) if m]
            token = re.search(r"[0-9a-f]{32}", line)
            if token:
                learned.append(token.group(0))
            terms += [x for x in learned if x and x not in terms]
    return kept


def test_trace_equals_sequential_pass(spark, data_root):
    location = f"{data_root}/odd"
    rows = duckdb.sql(f"SELECT DISTINCT file, line_no, line FROM '{location}/service_logs.parquet' "
                      "ORDER BY file, line_no").fetchall()
    for search, errors in [("authtoken=", False), ("Returning NULL", True)]:
        got = {tuple(r) for r in monitoring.trace_logs(spark, location, search, errors).collect()}
        assert got == _sequential_trace(rows, search, errors)


def _logs(spark, lines):
    return spark.createDataFrame(lines, "file string, line_no bigint, line string")


def test_learned_terms_apply_to_later_lines_only_and_match_as_substrings(spark):
    # made up for the test: a request seen through two processes
    lines = [
        ("a.log", 1, "[2024-11-01 00:00:00] app.circ [INFO:91234:x.pm:1:777] before"),
        ("a.log", 2, "[2024-11-01 00:00:01] app.circ [INFO:123:x.pm:1:555] find me"),
        ("a.log", 3, "[2024-11-01 00:00:02] app.circ [INFO:91234:x.pm:1:888] later"),
        ("a.log", 4, "[2024-11-01 00:00:03] app.cat [INFO:42:y.pm:1:555] same trace"),
        ("b.log", 1, "2024-11-01 00:00:04 app001 unrelated"),
    ]
    got = monitoring.trace_lines(_logs(spark, lines), search="find me").select("file", "line_no").collect()
    assert sorted(tuple(r) for r in got) == [("a.log", 2), ("a.log", 3), ("a.log", 4)]
    whole = monitoring.trace_lines(_logs(spark, lines), search="find me", whole_tokens=True).collect()
    assert sorted((r.file, r.line_no) for r in whole) == [("a.log", 2), ("a.log", 4)]


def test_parse_layouts_and_quarantine(spark):
    lines = [
        ("f", 1, "2024-11-01 12:37:27 app001 json_gateway: Returning NULL from call x"),
        ("f", 2, "[2024-11-03 21:40:13] app.settings [ERR :27318:Actor.pm:1650:2893840] failed  twice"),
        ("f", 3, "2024-11-08 00:5"),
        ("f", 4, "2024-02-30 10:00:00 app001 impossible date"),
        ("f", 1, "2024-11-01 12:37:27 app001 json_gateway: Returning NULL from call x"),
    ]
    parsed = {r.line_no: r for r in parse_lines(_logs(spark, lines)).collect()}
    assert len(parsed) == 4
    assert (parsed[1].layout, parsed[1].host, parsed[1].message) == ("syslog", "app001",
                                                                     "json_gateway: Returning NULL from call x")
    assert (parsed[2].layout, parsed[2].level, parsed[2].pid, parsed[2].trace, parsed[2].message) == (
        "trace", "ERR", 27318, 2893840, "failed  twice")
    assert parsed[3].layout is None and parsed[4].layout is None


def test_null_alert_window_covers_previous_minutes(spark):
    lines = [("g", i, f"2024-11-01 10:0{m}:00 app001 json_gateway: Returning NULL from call x")
             for i, m in enumerate([0, 0, 3, 9])]
    syslog = monitoring.syslog_lines(_logs(spark, lines))
    got = {r.minute.minute: (r.null_count, r.status)
           for r in monitoring.gateway_null_counts(syslog, minutes=5, warn=2, crit=3).collect()}
    assert got[0] == (2, 1) and got[3] == (3, 2) and got[5] == (3, 2) and got[6] == (1, 0) and got[9] == (1, 0)
    assert sorted(got) == list(range(10))


def test_health_warns_on_silent_hours(spark):
    lines = [
        ("s", 1, "2024-11-01 00:05:51 app005 SERVICE (app.search) : listener count: 1, drone count: 27/30"),
        ("s", 2, "2024-11-01 02:10:00 app001 ROUTER : controller count: 0"),
    ]
    out = {(r.host, r.hour.hour): (r.lines, r.max_drone_pct, r.status)
           for r in monitoring.health_by_hour(monitoring.syslog_lines(_logs(spark, lines))).collect()}
    assert out[("app005", 0)] == (1, 90, 2)
    assert out[("app005", 1)] == (0, None, 1)
    assert out[("app001", 2)] == (1, None, 2)
    assert len(out) == 6


def test_log_files_load_from_where_the_last_run_stopped(spark, scratch_dir):
    """Files grow, shrink, vanish in the middle of a line and come anew; the table always equals a single load."""
    folder, table = f"{scratch_dir}/logs", f"{scratch_dir}/table"
    files = {}

    def put(name, content, mode="wb"):
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", mode) as file:
            file.write(content.encode())
        files[name] = content if mode == "wb" else files[name] + content

    def expected(chosen=lambda name: True):
        return sorted((name, n, line) for name, text in files.items() if chosen(name) for n, line in enumerate(text.split("\n")[:-1], 1))

    def load(**chosen):
        return sorted(map(tuple, load_log_files(spark, folder, table, **chosen).collect()))

    put("2024/11/01/a b/gateway.10.log", "first\n\n  blanks \r\nnot yet")
    put("2024/11/01/c/gateway.11.log", "".join(f"line {n} é\n" for n in range(3000)))
    put("2024/11/02/c/gateway.00.log", "")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")  # so that one file is read by many tasks
    try:
        assert load(last="2024/11/01/b") == expected(lambda name: "a b" in name)
        assert load() == expected()
        put("2024/11/01/a b/gateway.10.log", " ended\nmore\n", "ab")
        put("2024/11/01/c/gateway.11.log", "".join(f"more {n}\n" for n in range(900)), "ab")
        put("2024/11/02/c/gateway.00.log", "now\nthere", "ab")
        assert load() == expected()
        assert load() == expected()
        put("2024/11/01/c/gateway.11.log", "shorter\n")
        put("2024/11/01/a b/gateway.10.log", "")
        assert load() == expected()
        put("2024/11/01/c/gateway.11.log", "and longer\n", "ab")
        assert load(first="2024/11/01/c") == expected(lambda name: name >= "2024/11/01/c")
        assert sorted(map(tuple, loaded_lines(spark, table).collect())) == expected()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_a_stopped_load_changes_nothing(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/logs")
    with open(f"{scratch_dir}/logs/stats.00.log", "w", encoding="utf-8") as file:
        file.write("2024-11-01 10:00:00 app001 Returning NULL from call x\n")
    table = f"{scratch_dir}/table"
    assert loaded_lines(spark, table).collect() == []

    def stop(folder):
        spark.range(1).write.parquet(f"{folder}/lines")
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        publish(spark, table, stop)
    load_log_files(spark, f"{scratch_dir}/logs", table)
    alerts = monitoring.gateway_null_alerts(spark, "unused", logs=loaded_lines(spark, table)).collect()
    assert [row.null_count for row in alerts] == [1]


def test_exact_history_keeps_only_real_checkins_and_deletions(spark, data_root):
    location = f"{data_root}/sf0.001"
    as_delivered = snapshot.transactions_history(spark, location)
    exact = snapshot.transactions_history(spark, location, exact=True)
    assert exact.where("transaction_type = 'checkin' AND transaction_date IS NULL").count() == 0
    assert exact.count() < as_delivered.count()
    assert exact.where("transaction_type IN ('circ', 'renewal')").count() == as_delivered.where(
        "transaction_type IN ('circ', 'renewal')").count()


def test_ingesting_an_empty_log_gives_no_events(spark, scratch_dir):
    folder = write_tables(spark, f"{scratch_dir}/tables")
    assert monitoring.log_ingest(spark, folder, f"{scratch_dir}/out").count() == 0
