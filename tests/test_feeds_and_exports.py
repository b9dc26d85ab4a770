"""Feed file formats (golden bytes), export jobs, the maintained bibs table and org scoping."""

import datetime as dt
import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from lendlake.plans import exports, lending, shared, snapshot
from lendlake.sinks.feeds import FeedFile, csv_lines, lending_text, snapshot_text, tagged_lines, write_csv_feed
from lendlake.sources.tables import read_tables
from tests.helpers import rows_of


def test_snapshot_dialect_golden_bytes(spark, scratch_dir):
    df = spark.createDataFrame(
        [(1, "plain", dt.date(2024, 6, 15)), (2, 'say "hi"/ ', None), (3, None, dt.date(2024, 1, 2)),
         (4, "trail/", None)], "id bigint, txt string, day date")
    target = f"{scratch_dir}/Items_20240615.csv"
    n = write_csv_feed(spark, df, target, "id,txt,day", ["txt"], snapshot_text)
    assert n == 4
    raw = open(target, "rb").read()
    assert raw.startswith(b"id,txt,day\n") and raw.endswith(b"\n") and b"\r" not in raw
    assert sorted(raw.split(b"\n")[1:-1]) == [b"1,plain,2024-06-15", b'2,"say ""hi""/",', b"3,,2024-01-02",
                                               b"4,trail,"]


def test_lending_dialect_uses_crlf_and_quotes_only_named_columns(spark, scratch_dir):
    df = spark.createDataFrame([("RDG", "RDG-HARB", "Harbor Branch", "9780306406157")],
                               "System_Code string, Branch_Code string, Branch_Name string, EAN string")
    target = f"{scratch_dir}/BRANCHDATA.csv"
    write_csv_feed(spark, df, target, ",".join(df.columns), ["Branch_Name"], lending_text, "\r\n")
    assert open(target, "rb").read() == (  # one row, so the whole file is known
        b"System_Code,Branch_Code,Branch_Name,EAN\r\nRDG,RDG-HARB,\"Harbor Branch\",9780306406157\r\n")


def test_tagged_lines_and_gzip_assembly(spark, scratch_dir):
    df = spark.createDataFrame([(2, "BIB", "a,b", None, ""), (1, "BIB", "x", 5, "y")],
                               "id bigint, tag string, title string, n bigint, e string")
    target = f"{scratch_dir}/X.DAT.gz"
    f = FeedFile(spark, target, gz=True)
    count = f.add(tagged_lines(df, ["tag", "id", "title", None, "n", "e"], key="id"))
    f.finish(head="##HEADER##\n", tail=f"##TRAILER##,{count}\n")
    lines = gzip.open(target, "rt").read().split("\n")
    assert lines[0] == "##HEADER##" and lines[-2:] == ["##TRAILER##,2", ""]
    assert sorted(lines[1:-2]) == ["##BIB##,1,##x##,,5,##y##", "##BIB##,2,##a,b##,,,"]
    assert not any(name.startswith("_staging") for name in os.listdir(scratch_dir))


def test_csv_lines_keep_null_as_empty(spark):
    df = spark.createDataFrame([(None, None)], "a bigint, b string")
    assert [r.value for r in csv_lines(df, ["b"], snapshot_text).collect()] == [","]


def test_snapshot_export_matches_feeds_and_reruns_identically(spark, data_root, scratch_dir):
    location = f"{data_root}/sf0.001"
    manifest = {r.file_name: r.data_rows for r in exports.snapshot_export(spark, location, scratch_dir).collect()}
    assert set(manifest) == {f"{k}_20240615.csv" for k in exports.SNAPSHOT_FILES}
    assert manifest["Items_20240615.csv"] == snapshot.items_feed(spark, location).count()
    assert manifest["Orders_20240615.csv"] == snapshot.orders_feed(spark, location).count()
    orders = open(f"{scratch_dir}/Orders_20240615.csv").read().splitlines()
    assert orders[0] == "biblio_id,hold_count,holds_branch"
    assert len(orders) == manifest["Orders_20240615.csv"] + 1
    first = hashlib.md5(open(f"{scratch_dir}/Items_20240615.csv", "rb").read()).hexdigest()
    exports.snapshot_export(spark, location, scratch_dir, files=["Items"])
    assert hashlib.md5(open(f"{scratch_dir}/Items_20240615.csv", "rb").read()).hexdigest() == first


def test_exports_reject_unknown_org_before_writing(spark, data_root, scratch_dir):
    location = f"{data_root}/sf0.001"
    with pytest.raises(ValueError):
        exports.snapshot_export(spark, location, f"{scratch_dir}/snap", org="NOPE")
    with pytest.raises(ValueError):
        exports.lending_export(spark, location, f"{scratch_dir}/lend", roots="RDG,rdg")
    with pytest.raises(ValueError):
        exports.snapshot_export(spark, location, f"{scratch_dir}/snap", as_of="2024-02-30")
    with pytest.raises(ValueError):
        exports.snapshot_export(spark, location, f"{scratch_dir}/snap", files=["Items", "Patrons"])
    assert not os.path.exists(f"{scratch_dir}/snap") and not os.path.exists(f"{scratch_dir}/lend")


def test_collection_extract_trailer_counts_written_lines(spark, data_root, scratch_dir):
    location = f"{data_root}/sf0.001"
    sections = dict(exports.collection_extract(spark, location, scratch_dir).collect())
    lines = gzip.open(f"{scratch_dir}/LIBCODE20240615.DAT.gz", "rt").read().splitlines()
    assert lines[0] == "##HEADER##,##DAT##,##20240615##,##LIBCODE##,,,##USA##"
    assert lines[-1] == f"##TRAILER##,{sections['bib']},{sections['item']}"
    assert len(lines) == 2 + sections["bib"] + sections["item"]
    assert all(len(line.split(",")) >= 13 for line in lines[1:1 + sections["bib"]])


def test_lending_export_writes_both_files_per_root(spark, data_root, scratch_dir):
    location = f"{data_root}/sf0.001"
    manifest = dict(exports.lending_export(spark, location, scratch_dir).collect())
    assert set(manifest) == {"BRANCHDATA_RDG_06152024.csv", "LENDINGDATA_RDG_06152024.csv"}
    raw = open(f"{scratch_dir}/BRANCHDATA_RDG_06152024.csv", "rb").read()
    assert raw.count(b"\r\n") == manifest["BRANCHDATA_RDG_06152024.csv"] + 1
    assert manifest["LENDINGDATA_RDG_06152024.csv"] == lending.weekly_lending(spark, location).count()


def test_bib_refresh_from_empty_equals_feed_and_is_stable(spark, data_root, scratch_dir):
    location = f"{data_root}/odd"
    first = snapshot.bib_feed_refresh(spark, location, None, f"{scratch_dir}/v1", now="2024-12-31")
    feed = snapshot.bibs_feed(spark, location)
    stamp = dt.datetime(2024, 12, 31)
    assert rows_of(first) == rows_of(feed.selectExpr("*", "timestamp_ntz'2024-12-31 00:00:00' AS last_update"))
    second = snapshot.bib_feed_refresh(spark, location, f"{scratch_dir}/v1", f"{scratch_dir}/v2", now=stamp)
    assert rows_of(second) == rows_of(first)
    with pytest.raises(ValueError):
        snapshot.bib_feed_refresh(spark, location, f"{scratch_dir}/v2", f"{scratch_dir}/v2")


def test_bib_refresh_parses_only_new_and_edited_bibs(spark, data_root):
    t = read_tables(spark, f"{data_root}/odd")
    live = t.bib_records.where("NOT deleted").select("id")  # deleted bibs that still have copies leave the table and come back
    feed = snapshot.feed_bibs(t, "NVL", None).join(live, "id", "left_semi")
    edited, added = [r.id for r in feed.sort("id").limit(2).collect()]
    old = F.when(F.col("id") == edited, F.lit("2000-01-01")).otherwise("2100-01-01").cast("timestamp_ntz")
    previous = feed.where(F.col("id") != added).select(F.col("id").alias("biblio_id"), old.alias("last_update"))
    todo = snapshot.bibs_to_describe(t, snapshot.kept_bib_rows(t, previous))
    assert {r.id for r in todo.join(live, "id", "left_semi").collect()} == {edited, added}


def test_holds_history_writes_its_metarecord_pairs(spark, data_root, scratch_dir):
    snapshot.holds_history(spark, f"{data_root}/odd", pairs_path=f"{scratch_dir}/pairs")
    assert rows_of(spark.read.parquet(f"{scratch_dir}/pairs")) == rows_of(snapshot.metarecords_history(spark, f"{data_root}/odd"))


def test_bib_refresh_keeps_drops_and_recomputes(spark, data_root, scratch_dir):
    location = f"{data_root}/sf0.001"
    feed = {r.biblio_id: r for r in snapshot.bibs_feed(spark, location).collect()}
    bibs = {r.id: r for r in spark.read.parquet(f"{location}/bib_records.parquet").collect()}
    live = next(i for i in feed if not bibs[i].deleted)
    gone = next(i for i, b in bibs.items() if b.deleted)
    orphan = next(i for i, b in bibs.items() if not b.deleted and i not in feed)
    old = dt.datetime(1990, 1, 1)
    columns = snapshot.BIB_COLUMNS + ["last_update"]
    previous = spark.createDataFrame(
        [(live, "stale", None, None, None, None, None, None, None, old),
         (gone, "x", None, None, None, None, None, None, None, old),
         (orphan, "kept", None, None, None, None, None, None, None, dt.datetime(2100, 1, 1))],
        "biblio_id bigint, eans string, material_type string, title string, author string, series string, "
        "pub_date string, publisher_supplier string, price string, last_update timestamp_ntz").select(*columns)
    previous.write.parquet(f"{scratch_dir}/p")
    out = {r.biblio_id: r for r in snapshot.bib_feed_refresh(spark, location, f"{scratch_dir}/p",
                                                             f"{scratch_dir}/n").collect()}
    assert gone not in out
    assert out[orphan].eans == "kept" and out[orphan].last_update == dt.datetime(2100, 1, 1)
    assert out[live].eans == feed[live].eans and out[live].last_update == dt.datetime(2024, 12, 31)
    assert set(feed) <= set(out)


def test_org_scope_matching(spark, data_root):
    location = f"{data_root}/sf0.001"

    def ids(df):
        return sorted(r.id for r in df.collect())

    assert ids(shared.org_scope(spark, location, ["nvl"])) == ids(shared.org_scope(spark, location, ["NVL"]))
    assert ids(shared.org_scope(spark, location, ["nvl"], match="exact")) == []
    assert ids(shared.org_scope(spark, location, [])) == []
    both = ids(shared.org_scope(spark, location, ["NVL", "NVL-ELMS"]))
    assert both == ids(shared.org_scope(spark, location, ["NVL"]))
    holding = shared.org_scope(spark, location, ["RDG"], match="exact", holding_only=True).collect()
    assert holding and all(r.shortname != "RDG" for r in holding)


def test_lending_export_writes_every_root(spark, data_root, scratch_dir):
    location = f"{data_root}/sf0.001"
    manifest = dict(exports.lending_export(spark, location, scratch_dir, roots="RDG, LKS", as_of="2024-03-01").collect())
    assert set(manifest) == {f"{kind}_{root}_03012024.csv" for kind in ("BRANCHDATA", "LENDINGDATA")
                             for root in ("RDG", "LKS")}
    lks = open(f"{scratch_dir}/BRANCHDATA_LKS_03012024.csv", "rb").read().split(b"\r\n")
    assert lks[0].startswith(b"System_Code,") and all(line.startswith(b"LKS,") for line in lks[1:-1])


def test_collection_extract_names_file_by_code_and_date(spark, data_root, scratch_dir):
    location = f"{data_root}/sf0.001"
    sections = dict(exports.collection_extract(spark, location, scratch_dir, code="ABC", org="rdg",
                                               as_of="2024-01-31").collect())
    lines = gzip.open(f"{scratch_dir}/ABC20240131.DAT.gz", "rt").read().splitlines()
    assert lines[0] == "##HEADER##,##DAT##,##20240131##,##ABC##,,,##USA##"
    assert lines[-1] == f"##TRAILER##,{sections['bib']},{sections['item']}"
    assert all(",##ABC##," in line for line in lines[1:-1])


def test_sections_are_in_key_order_for_any_number_of_partitions(spark, scratch_dir):
    lines = spark.range(200).selectExpr("concat('line ', id) AS value", "(id * 37) % 200 AS _k0")
    files = []
    for parts in ("1", "5"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        feed = FeedFile(spark, f"{scratch_dir}/feed-{parts}.txt")
        assert feed.add(lines) == 200
        feed.finish()
        with open(f"{scratch_dir}/feed-{parts}.txt") as file:
            files.append(file.read().split())
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    keys = [int(n) * 37 % 200 for n in files[0][1::2]]
    assert keys == list(range(200)) and files[0] == files[1]
