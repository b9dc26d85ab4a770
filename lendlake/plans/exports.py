"""Feed exports: write the snapshot, lending and collection files and return a manifest.

Arguments are checked before any work (unknown org shortnames and bad dates
raise). Each file is written whole under `out_dir`, replacing an earlier file
of the same name. The files of one export are independent Spark jobs, so they
are submitted concurrently from a small thread pool and share the cluster.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import DEFAULT_RUN_DATE, as_date, mmddyyyy, yyyymmdd
from lendlake.plans import collection, lending, snapshot
from lendlake.sinks.feeds import FeedFile, ensure_dir, lending_text, snapshot_text, tagged_lines, text_columns, \
    write_csv_feed
from lendlake.sinks.paths import fresh_dir
from lendlake.sources.tables import read_tables

SNAPSHOT_FILES = ("Items", "Circs", "Holds", "Metarecords", "Orders", "Bibs")
HOLDS_HEADER = "biblio_id,hold_count,holds_branch"
LENDING_QUOTED = ["Branch_Name", "Postal_Code", "Address"]
MANIFEST_SCHEMA = "file_name string, data_rows bigint"


def _check_org(spark: SparkSession, location: str, names: list[str], match: str) -> None:
    t = read_tables(spark, location)
    for name in names:
        found = t.org_units.where(
            (F.col("shortname") == name) if match == "exact" else (F.lower("shortname") == name.lower())).limit(1)
        if not found.take(1):
            raise ValueError(f"unknown org unit shortname: {name!r}")


def _manifest(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def _in_parallel(tasks):
    """Run independent write tasks concurrently; results in task order."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(task) for task in tasks]]


def _write_snapshot_files(spark, out_dir, frames: dict[str, tuple[DataFrame, str]], suffix: str):
    ensure_dir(spark, out_dir)

    def task(kind, df, header):
        name = f"{kind}_{suffix}.csv"
        return name, write_csv_feed(spark, df, f"{out_dir}/{name}", header, text_columns(df), snapshot_text)

    return _manifest(spark, _in_parallel([lambda k=k, d=d, h=h: task(k, d, h) for k, (d, h) in frames.items()]))


def snapshot_export(spark: SparkSession, location: str, out_dir: str | None = None, org: str = "NVL",
                    as_of=DEFAULT_RUN_DATE, exclude_mods=None, files=SNAPSHOT_FILES) -> DataFrame:
    """Write the as-of snapshot files for one library tree; one manifest row per file."""
    as_of = as_date(as_of)
    _check_org(spark, location, [org], "insensitive")
    unknown = set(files) - set(SNAPSHOT_FILES)
    if unknown:
        raise ValueError(f"unknown snapshot files: {sorted(unknown)}")
    out_dir = out_dir or fresh_dir(spark, "snapshot")
    t, base = _shared_copies(spark, location, org, exclude_mods)
    try:
        builders = {
            "Items": lambda: snapshot._items(t, org, as_of, exclude_mods),
            "Circs": lambda: snapshot._transactions(t, org, as_of, exclude_mods),
            "Holds": lambda: snapshot.hold_rows(t, org, as_of, exclude_mods).select(
                "biblio_id", "hold_count", "holds_branch"),
            "Metarecords": lambda: snapshot.metarecord_rows(t, org, as_of, exclude_mods),
            "Orders": lambda: snapshot._orders(t, org),
            "Bibs": lambda: snapshot.bib_rows(t, snapshot.feed_bibs(t, org, exclude_mods)),
        }
        frames = {}
        for kind in files:
            df = builders[kind]()
            header = HOLDS_HEADER if kind == "Orders" else ",".join(df.columns)
            frames[kind] = (df, header)
        return _write_snapshot_files(spark, out_dir, frames, yyyymmdd(as_of))
    finally:
        base.unpersist()


def _shared_copies(spark: SparkSession, location: str, org: str, exclude_mods):
    """A table bundle whose copies are the scope's eligible copies (any date, deleted kept), persisted once.

    Every snapshot file starts from those copies with further filters, so
    the copies table is scanned and scoped once per export instead of once
    per file; re-applying the eligibility filters to the subset is exact.
    """
    from pyspark import StorageLevel

    from lendlake.operators.holdings import eligible_copies
    from lendlake.operators.scope import org_scope

    t = read_tables(spark, location)
    base = eligible_copies(t, org_scope(t, org), exclude_mods, None, keep_deleted=True).persist(
        StorageLevel.MEMORY_AND_DISK)
    return t.with_table("copies", base), base


def snapshot_history_export(spark: SparkSession, location: str, out_dir: str | None = None, org: str = "NVL",
                            exclude_mods=None) -> DataFrame:
    """Write the all-time snapshot files for a new recipient; one manifest row per file."""
    _check_org(spark, location, [org], "insensitive")
    out_dir = out_dir or fresh_dir(spark, "snapshot_history")
    t, base = _shared_copies(spark, location, org, exclude_mods)
    try:
        holds, copies = snapshot._history_holds(t, org, exclude_mods)
        frames = {}
        for kind, df in [
            ("Items", snapshot._items(t, org, None, exclude_mods)),
            ("Circs", snapshot._transactions(t, org, None, exclude_mods)),
            ("Holds", snapshot._hold_counts(t, holds, copies).select("biblio_id", "hold_count", "holds_branch")),
            ("Metarecords", snapshot._metarecord_pairs(t, holds, copies)),
            ("Orders", snapshot._orders(t, org)),
            ("Bibs", snapshot.bib_rows(t, snapshot.feed_bibs(t, org, exclude_mods))),
        ]:
            frames[kind] = (df, HOLDS_HEADER if kind == "Orders" else ",".join(df.columns))
        return _write_snapshot_files(spark, out_dir, frames, "all_time")
    finally:
        base.unpersist()


def lending_export(spark: SparkSession, location: str, out_dir: str | None = None, roots: str = "RDG",
                   as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Write BRANCHDATA and LENDINGDATA files per root (CRLF lines); one manifest row per file."""
    as_of = as_date(as_of)
    names = [r.strip() for r in roots.split(",") if r.strip()] if isinstance(roots, str) else list(roots)
    _check_org(spark, location, names, "exact")
    out_dir = out_dir or fresh_dir(spark, "lending")
    ensure_dir(spark, out_dir)
    t = read_tables(spark, location)

    def task(prefix, root, df, quoted):
        name = f"{prefix}_{root}_{mmddyyyy(as_of)}.csv"
        return name, write_csv_feed(spark, df, f"{out_dir}/{name}", ",".join(df.columns), quoted, lending_text,
                                    "\r\n")

    tasks = []
    for root in names:
        tasks.append(lambda r=root: task("BRANCHDATA", r, lending.branch_rows(t, r, as_of), LENDING_QUOTED))
        tasks.append(lambda r=root: task("LENDINGDATA", r, lending.lending_rows(t, r, as_of), []))
    return _manifest(spark, _in_parallel(tasks))


def collection_extract(spark: SparkSession, location: str, out_dir: str | None = None, code: str = "LIBCODE",
                       org: str = "LKS", as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Write one gzipped extract (header, bib lines, item lines, trailer); line counts per section."""
    as_of = as_date(as_of)
    _check_org(spark, location, [org], "insensitive")
    out_dir = out_dir or fresh_dir(spark, "collection")
    ensure_dir(spark, out_dir)
    t = read_tables(spark, location)
    day = yyyymmdd(as_of)
    f = FeedFile(spark, f"{out_dir}/{code}{day}.DAT.gz", gz=True)
    bib_lines = tagged_lines(collection.bib_rows(t, code, org, as_of), collection.BIB_COLUMNS, key="bib_id")
    item_lines = tagged_lines(collection.item_rows(t, code, org, as_of), collection.ITEM_LINE, key="copy_id")
    bib_section, item_section = f.reserve(), f.reserve()
    bibs, items = _in_parallel([lambda: f.add(bib_lines, bib_section), lambda: f.add(item_lines, item_section)])
    f.finish(head=f"##HEADER##,##DAT##,##{day}##,##{code}##,,,##USA##\n", tail=f"##TRAILER##,{bibs},{items}\n")
    return spark.createDataFrame([("header", 1), ("bib", bibs), ("item", items), ("trailer", 1)],
                                 "section string, lines bigint")


def collection_holds_extract(spark: SparkSession, location: str, out_dir: str | None = None, code: str = "LIBCODE",
                             org: str = "LKS", as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Write one gzipped file of tagged hold lines; one manifest row (name without .gz, line count)."""
    as_of = as_date(as_of)
    _check_org(spark, location, [org], "insensitive")
    out_dir = out_dir or fresh_dir(spark, "collection_holds")
    ensure_dir(spark, out_dir)
    name = f"Holds-{code}{yyyymmdd(as_of)}.csv"
    f = FeedFile(spark, f"{out_dir}/{name}.gz", gz=True)
    n = f.add(tagged_lines(collection.hold_rows(read_tables(spark, location), org), collection.HOLD_LINE))
    f.finish()
    return _manifest(spark, [(name, n)])
