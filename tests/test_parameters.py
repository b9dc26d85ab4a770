"""Jobs with parameters other than their defaults: library lists, roots, months, ranges."""

import datetime as dt

from lendlake.plans.reports import circulation, collections, services
from tests.helpers import duck, rows_of, sql_rows


def test_libraries_as_unit_ids_and_as_roots(spark, data_root):
    location = f"{data_root}/sf0.01"
    con = duck(location)
    months = ["2023-11", "2024-02"]
    sql = """
        SELECT strftime(l.xact_start, '%Y-%m') AS month, o.name AS library, count(*) AS loan_count
        FROM (SELECT DISTINCT * FROM loans WHERE NOT aged) l JOIN org_units o ON l.circ_lib = o.id
        WHERE strftime(l.xact_start, '%Y-%m') IN ('2023-11', '2024-02') AND o.id IN ({ids})
        GROUP BY ALL"""
    by_ids = circulation.monthly_checkouts_by_library(spark, location, months=months, libraries=[7, 11, 999])
    assert rows_of(by_ids) == sql_rows(con, sql.format(ids="7, 11, 999"))
    rdg_tree = "SELECT id FROM org_units WHERE id = 3 OR parent_ou = 3 OR parent_ou IN (SELECT id FROM org_units WHERE parent_ou = 3)"
    by_root = circulation.monthly_checkouts_by_library(spark, location, months=months, libraries="rdg")
    assert rows_of(by_root) == sql_rows(con, sql.format(ids=rdg_tree))
    two_roots = circulation.monthly_checkouts_by_library(spark, location, months=months, libraries=["RDG", "LKS"])
    assert len(two_roots.collect()) > len(by_root.collect())


def test_ranges_and_lists(spark, data_root):
    location = f"{data_root}/sf0.01"
    con = duck(location)
    got = collections.inventory_brief(spark, location, labels=("100", "300"), libraries=[6, 10, 14],
                                      locations=[1, 2, 3, 4, 5])
    assert rows_of(got) == sql_rows(con, """
        SELECT c.location_name, cn.label, b.title, c.barcode
        FROM copies c JOIN call_numbers cn ON c.call_number = cn.id LEFT JOIN bib_records b ON cn.record = b.id
        WHERE cn.label BETWEEN '100' AND '300' AND cn.owning_lib IN (6, 10, 14) AND c.location IN (1, 2, 3, 4, 5)""")
    hours = services.loans_by_hour(spark, location, days=(dt.date(2023, 3, 1), "2023-03-31"), libraries="LKS")
    assert sum(r.loan_count for r in hours.collect()) == con.execute("""
        SELECT count(*) FROM (SELECT DISTINCT * FROM loans WHERE NOT aged) l
        WHERE CAST(l.xact_start AS DATE) BETWEEN DATE '2023-03-01' AND DATE '2023-03-31'
          AND l.circ_lib IN (SELECT id FROM org_units WHERE id = 4 OR parent_ou = 4
                             OR parent_ou IN (SELECT id FROM org_units WHERE parent_ou = 4))""").fetchone()[0]
