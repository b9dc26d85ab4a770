"""Works, related titles, pull lists and notices on small rows built here, beside the checks of their SQL statements."""

import glob
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from lendlake.operators.matching import serve_in_order
from lendlake.operators.numbering import number_within
from lendlake.plans import desk, works
from tests.helpers import duck, write_tables

DAY = datetime(2024, 5, 1)


def _bib(id, title=None, author=None, isbn=None, **more):
    return {"id": id, "title": title, "author": author, "isbn": isbn, "deleted": False, "active": True, "marc": "", "search_formats": [], **more}


def test_work_groups_follow_long_chains_and_large_keys(spark, scratch_dir):
    def isbn(n):
        return f"{n:012d}0"

    chain = [_bib(i, isbn=[isbn(i), isbn(i + 1)]) for i in range(100, 160)]
    shared = [_bib(i, "The  Sea!", "Ban, J.") for i in range(1000, 3000)]
    single = [_bib(1, "the sea", ""), _bib(2, "?!", "Ban"), _bib(3, "THE SEA", "ban ; x"), _bib(4, "thé sea", "Ban"),
              _bib(5, "the sea", "ban", deleted=True), _bib(6, "The sea.", "BAN")]
    random.Random(1).shuffle(chain)
    where = write_tables(spark, scratch_dir, bib_records=chain + shared + single)
    rows = {r.biblio_id: (r.work_id, r.work_size) for r in works.work_groups(spark, where).collect()}
    assert {rows.pop(i) for i in range(100, 160)} == {(100, 60)}
    assert {rows.pop(i) for i in range(1000, 3000)} == {(6, 2001)}
    assert rows == {1: (1, 1), 2: (2, 1), 3: (3, 1), 4: (4, 1), 6: (6, 2001)}


def test_shared_readers_of_heavy_readers(spark):
    rng = random.Random(2)
    read = {(0, b) for b in range(60)} | {(u, rng.randrange(60)) for u in range(1, 40) for _ in range(9)}
    counts = Counter((a, b) for u, a in read for v, b in read if u == v and a < b)
    found = works.shared_reader_counts(spark.createDataFrame(sorted(read), "usr long, biblio_id long"), least=2, together=7)
    assert sorted(map(tuple, found.collect())) == sorted((a, b, n) for (a, b), n in counts.items() if n >= 2)


@pytest.mark.parametrize("seed", range(4))
def test_claims_are_served_as_if_one_by_one(spark, seed):
    """Lists overlap in every way; one of them has far more claims than choices."""
    rng = random.Random(seed)
    lists = {n: rng.sample(range(30), rng.randrange(1, 14)) for n in range(12)}
    claims = [(i, rng.choice((0, rng.randrange(14))), rng.randrange(20)) for i in range(150)]
    free, expected = set(range(30)), {}
    for claim, name, _ in sorted(claims, key=lambda c: (c[2], c[0])):
        if (best := next((choice for choice in lists.get(name, ()) if choice in free), None)) is not None:
            free.remove(best)
            expected[claim] = best
    places = [(name, place, choice) for name, given in lists.items() for place, choice in enumerate(given, 1)]
    served = serve_in_order(spark.createDataFrame([(c, n, t, c) for c, n, t in claims], "claim long, list long, time long, id long"),
                            spark.createDataFrame(places, "list long, place int, choice long"), ["time", "id"])
    assert {row.claim: row.choice for row in served.collect()} == expected


def test_no_claims(spark):
    none = spark.createDataFrame([], "claim long, list long, time long")
    assert serve_in_order(none, spark.createDataFrame([(1, 1, 1)], "list long, place int, choice long"), ["time"]).collect() == []


def test_numbers_run_on_over_tasks(spark):
    rows = [(g, i) for g, n in ((1, 500), (2, 1), (3, 40)) for i in range(n)]
    random.Random(3).shuffle(rows)
    found = number_within(spark.createDataFrame(rows, "g int, v int"), "g", ["v"], "n").collect()
    assert sorted(map(tuple, found)) == sorted((g, v, v + 1) for g, v in rows)


def test_notices_are_printed_by_library(spark, scratch_dir):
    loans = [{"id": i, "circ_lib": lib, "usr": 1, "target_copy": 7, "due_date": DAY - timedelta(days=i), "xact_start": DAY, "aged": False}
             for i, lib in ((1, 3), (2, 3), (2, 3), (3, 4))]
    where = write_tables(
        spark, f"{scratch_dir}/in", loans=loans, copies=[{"id": 7, "barcode": "c7", "dummy_title": "Map", "call_number": -1}],
        patrons=[{"id": 1, "family_name": "Made-Up", "first_given_name": "Ann", "cards": [], "addresses": []}],
        org_units=[{"id": 3, "name": "North", "addresses": [], "workstations": []}])
    rows = desk.overdue_notices_due(spark, where, day="2024-05-01", output_path=f"{scratch_dir}/out").collect()
    assert sorted((r.circ_lib, r.library, r.overdue_count, [i.days_overdue for i in r["items"]]) for r in rows) == [
        (3, "North", 2, [2, 1]), (4, None, 1, [3])]
    written = defaultdict(list)
    for path in glob.glob(f"{scratch_dir}/out/circ_lib=*/part-*"):
        with open(path, encoding="utf-8") as file:
            written[path.split("circ_lib=")[1].split("/")[0]].append(file.read())
    assert dict(written) == {
        "3": ["Ann Made-Up\nCard unknown, 2 overdue\n  2024-04-29  2 days  Map  c7\n  2024-04-30  1 days  Map  c7\n\n"],
        "4": ["Ann Made-Up\nCard unknown, 1 overdue\n  2024-04-28  3 days  Map  c7\n\n"]}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_pull_list_equals_a_sequential_pass(spark, data_root, scale):
    tables = duck(f"{data_root}/{scale}")
    free = tables.execute("""
        SELECT c.circ_lib, n.label, c.id, c.location_name, b.title, c.barcode, c.parts, {'T': n.record, 'V': n.id, 'C': c.id, 'F': c.id, 'R': c.id, 'M': b.metarecord}
        FROM copies c JOIN call_numbers n ON n.id = c.call_number AND NOT n.deleted LEFT JOIN bib_records b ON b.id = n.record
        WHERE NOT c.deleted AND status = 0 AND holdable AND location_holdable AND status_holdable ORDER BY encode(n.label), c.id""").fetchall()
    holds = tables.execute("""SELECT id, hold_type, target, pickup_lib FROM holds WHERE capture_time IS NULL AND fulfillment_time IS NULL
                              AND cancel_time IS NULL AND NOT frozen ORDER BY request_time, id""").fetchall()
    pulled = []
    for hold, kind, target, lib in holds:
        copy = next((c for c in free if c[0] == lib and (target in c[6] if kind == "P" else c[7].get(kind, -1) == target)), None)
        if copy:
            free.remove(copy)
            pulled.append((lib, copy[1].encode(), copy[2], *copy[1:2], *copy[3:6], hold))
    seen, expected = Counter(), []
    for lib, _, _, *rest in sorted(pulled, key=lambda p: p[:3]):
        seen[lib] += 1
        expected.append((lib, seen[lib], *rest))
    assert sorted(map(tuple, desk.hold_pull_list(spark, f"{data_root}/{scale}").collect())) == sorted(expected)
