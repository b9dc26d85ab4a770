"""Privacy runs write new versions of their tables, leave everything else alone, and find nothing the second time."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lendlake.plans import privacy
from lendlake.sinks.versions import versions
from tests.helpers import rows_of, write_tables

OLD, NEW = datetime(2020, 1, 1), datetime(2024, 1, 1)


def _loan(id, parent=None, finish=OLD, **more):
    return {"id": id, "parent_circ": parent, "xact_finish": finish, "xact_start": OLD, "usr": 7, "aged": False, **more}


def test_one_unfinished_renewal_holds_back_its_whole_chain(spark, scratch_dir):
    chain = [_loan(i, i - 1 if i > 100 else None) for i in range(100, 160)]
    held = [_loan(i, i - 1 if i > 200 else None, finish=None if i == 230 else OLD) for i in range(200, 260)]
    others = [_loan(1), _loan(1), _loan(2, finish=NEW), _loan(3, parent=999, usr=None), _loan(4, aged=True, usr=None, finish=None), _loan(5, parent=4)]
    where = write_tables(spark, f"{scratch_dir}/in", loans=chain + held + others, patrons=[{"id": 7, "home_ou": 3, "profile": 2, "profile_name": "Child"}],
                         archived_loan_patrons=[{"loan": 4, "home_ou": 8}])
    out = f"{scratch_dir}/out"
    rows = {r.loan: (r.home_ou, r.profile, r.profile_name, r.birth_year) for r in
            privacy.archive_finished_loans(spark, where, output_path=out).collect()}
    assert rows == {**{i: (3, 2, "Child", None) for i in [1, 5, *range(100, 160)]}, 3: (None,) * 4}
    newest = versions(spark, out)[-1]
    loans = {r.id: (r.aged, r.usr) for r in spark.read.parquet(f"{newest}/loans.parquet").collect()}
    assert loans == {r["id"]: (True, None) if r["id"] in rows or r["aged"] else (False, r["usr"]) for r in chain + held + others}
    assert {r.loan for r in spark.read.parquet(f"{newest}/archived_loan_patrons.parquet").collect()} == {4, *rows}
    assert privacy.archive_finished_loans(spark, where, output_path=out).count() == 0


def test_archiving_changes_nothing_else(spark, data_root, scratch_dir):
    where = f"{data_root}/odd"
    now = privacy.archive_finished_loans(spark, where, output_path=scratch_dir).select("loan")
    before = spark.read.parquet(f"{where}/loans.parquet").dropDuplicates(["id"])
    after = spark.read.parquet(f"{versions(spark, scratch_dir)[-1]}/loans.parquet")
    assert after.schema.names == before.schema.names
    rest = [c for c in before.columns if c not in ("usr", "aged")]
    assert rows_of(after.select(rest)) == rows_of(before.select(rest))
    untouched = now.withColumnRenamed("loan", "id")
    assert rows_of(after.join(untouched, "id", "left_anti")) == rows_of(before.join(untouched, "id", "left_anti"))


def test_purged_accounts_keep_no_personal_data(spark, data_root, scratch_dir):
    where = f"{data_root}/odd"
    purged = {r.patron for r in privacy.purge_inactive_patrons(spark, where, output_path=scratch_dir).collect()}
    newest = versions(spark, scratch_dir)[-1]
    patrons = spark.read.parquet(f"{newest}/patrons.parquet")
    gone = patrons.where(F.col("id").isin(list(purged)))
    assert {(r.family_name, r.email, r.day_phone, len(r.cards), len(r.addresses), r.active, r.deleted) for r in gone.collect()} == {
        ("", None, None, 0, 0, False, True)}
    before = spark.read.parquet(f"{where}/patrons.parquet")
    kept = ~F.col("id").isin(list(purged))
    assert rows_of(patrons.where(kept)) == rows_of(before.where(kept))
    assert not purged & {r.patron for r in spark.read.parquet(f"{newest}/patron_births.parquet").collect()}
    assert privacy.purge_inactive_patrons(spark, where, output_path=scratch_dir).count() == 0


def test_a_stopped_run_leaves_the_tables_before_in_use(spark, data_root, scratch_dir, monkeypatch):
    where = f"{data_root}/sf0.001"
    first = privacy.archive_finished_loans(spark, where, cutoff="2020-06-01", output_path=scratch_dir).count()
    before = versions(spark, scratch_dir)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(privacy, "archived_borrowers", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        privacy.archive_finished_loans(spark, where, output_path=scratch_dir)
    assert versions(spark, scratch_dir) == before
    more = privacy.archive_finished_loans(spark, where, output_path=scratch_dir).count()
    assert first + more == privacy.archive_finished_loans(spark, where).count()
