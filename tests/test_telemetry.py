"""Host telemetry rules on small hand-built samples."""

import datetime as dt

from lendlake.plans import telemetry

D = dt.datetime
SCHEMA = ("host string, ts timestamp_ntz, cpu_user bigint, cpu_nice bigint, cpu_system bigint, cpu_idle bigint, "
          "cpu_iowait bigint, cpu_irq bigint, cpu_softirq bigint, cpu_steal bigint, "
          "meminfo array<struct<key: string, kb: bigint>>, processes array<string>")


def _sample(host, ts, user, idle, steal=0, meminfo=(), processes=()):
    return (host, ts, user, 0, 0, idle, 0, 0, 0, steal, list(meminfo), list(processes))


def test_cpu_deltas_cross_midnight_and_reset(spark):
    rows = [
        _sample("a", D(2024, 11, 1, 23, 59, 50), 100, 900),
        _sample("a", D(2024, 11, 2, 0, 0, 5), 150, 950),
        _sample("a", D(2024, 11, 2, 0, 0, 5), 150, 950),
        _sample("a", D(2024, 11, 4, 0, 0, 0), 160, 1040, steal=10),
        _sample("a", D(2024, 11, 4, 0, 0, 15), 10, 20),
        _sample("b", D(2024, 11, 2, 0, 0, 0), 5, 5),
    ]
    out = {(r.host, r.ts): r for r in telemetry.cpu_rows(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(out) == {("a", D(2024, 11, 2, 0, 0, 5)), ("a", D(2024, 11, 4)), ("a", D(2024, 11, 4, 0, 0, 15))}
    first = out[("a", D(2024, 11, 2, 0, 0, 5))]
    assert (first.user_pct, first.idle_pct) == (50.0, 50.0)
    gap = out[("a", D(2024, 11, 4))]
    assert (gap.user_pct, gap.idle_pct, gap.steal_pct) == (9.09, 81.82, 9.09)
    reset = out[("a", D(2024, 11, 4, 0, 0, 15))]
    assert reset.user_pct is None and reset.idle_pct is None


def test_memory_needs_every_key_for_available(spark):
    full = [("MemTotal", 1000), ("MemFree", 100), ("Buffers", 50), ("Cached", 250)]
    rows = [_sample("a", D(2024, 11, 1), 0, 0, meminfo=full),
            _sample("a", D(2024, 11, 1, 0, 0, 15), 0, 0, meminfo=full[:3]),
            _sample("a", D(2024, 11, 1, 0, 0, 30), 0, 0, meminfo=[("MemTotal", 0)])]
    out = {r.ts: r for r in telemetry.memory_rows(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(out) == 2
    assert (out[D(2024, 11, 1)].available_kb, out[D(2024, 11, 1)].available_pct) == (400, 40.0)
    partial = out[D(2024, 11, 1, 0, 0, 15)]
    assert partial.cached_pct is None and partial.available_kb is None and partial.buffers_pct == 5.0


def test_process_counts_cover_every_configured_service(spark):
    procs = ["Listener [app.circ]", "Drone [app.circ]", "Drone [app.circ]", "Drone [app.other]", "drone [app.cat]"]
    rows = [_sample("a", D(2024, 11, 1), 0, 0, processes=procs)]
    out = {r.service: (r.listeners, r.drones, r.max_children)
           for r in telemetry.process_rows(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(out) == len(telemetry.SERVICES)
    assert out["app.circ"] == (1, 2, 40) and out["app.cat"] == (0, 0, 15)
