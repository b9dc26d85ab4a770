"""Feed rules on small hand-built tables: the edge cases each feed defines."""

import datetime as dt
import decimal

import pytest

from lendlake.operators.holds import hold_copy_ratio
from lendlake.plans import lending, shared, snapshot
from lendlake.plans.reports import acquisitions
from lendlake.sources.tables import read_tables
from tests.helpers import write_tables

D = dt.datetime


def _unit(uid, parent, short, holds=True, addresses=(), workstations=()):
    return {"id": uid, "parent_ou": parent, "ou_type": 3, "ou_type_name": "Branch", "can_have_vols": holds,
            "shortname": short, "name": f"{short} Library", "addresses": list(addresses),
            "workstations": list(workstations)}


def _copy(cid, **kw):
    row = {"id": cid, "call_number": 100, "circ_lib": 3, "location": 1, "location_name": "Stacks",
           "location_circulate": True, "location_holdable": True, "status": 0, "status_name": "Available",
           "status_holdable": True, "barcode": f"B{cid}", "circ_modifier": "BOOK", "circulate": True,
           "holdable": True, "deleted": False, "create_date": D(2020, 1, 1), "edit_date": D(2020, 1, 1),
           "notes": [], "parts": [], "stat_entries": []}
    row.update(kw)
    return row


def _loan(lid, copy, start, **kw):
    row = {"id": lid, "target_copy": copy, "usr": 7, "circ_lib": 3, "xact_start": start,
           "due_date": start + dt.timedelta(days=21), "phone_renewal": False, "desk_renewal": False,
           "opac_renewal": False, "aged": False}
    row.update(kw)
    return row


def _address(aid, kind, code, street="1 Main St", street2="Suite 2"):
    return {"id": aid, "address_type": kind, "street1": street, "street2": street2, "city": "Town", "state": "ZZ",
            "post_code": code}


UNITS = [
    _unit(1, None, "CONS", holds=False), _unit(2, 1, "NVL", holds=False),
    _unit(3, 2, "NVL-A", addresses=[_address(12, "MAILING", "222"), _address(11, "Physical", "111")]),
    _unit(5, 3, "NVL-A-BM"), _unit(4, 1, "RDG", holds=False),
    _unit(6, 4, "RDG-B", addresses=[_address(21, "Mailing", "333", street2=None), _address(22, "physical", None)]),
]


@pytest.fixture
def consortium(spark, scratch_dir):
    """A small made-up consortium with the awkward rows each rule is about."""
    copies = [
        _copy(1), _copy(2, circ_modifier=""), _copy(3, circ_modifier=None), _copy(4, circ_modifier="DVD"),
        _copy(5, circ_lib=6), _copy(6, create_date=D(2024, 6, 15)),
        _copy(7, deleted=True, edit_date=D(2024, 6, 14, 9)), _copy(8, status=3, edit_date=D(2024, 6, 14, 0)),
        _copy(9, circ_lib=6, call_number=101, status=9, status_holdable=False),
    ]
    loans = [
        _loan(1, 1, D(2023, 1, 5)), _loan(1, 1, D(2023, 1, 5)),
        _loan(2, 1, D(2024, 6, 20)),
        _loan(3, 1, D(2024, 6, 14, 10), parent_circ=2, checkin_time=D(2024, 6, 15, 0)),
        _loan(4, 1, D(2024, 6, 14, 0)),
        _loan(5, 9, D(2024, 6, 10), circ_lib=6, parent_circ=1), _loan(6, 9, D(2024, 6, 12), circ_lib=6),
        _loan(7, 9, D(2024, 5, 1), circ_lib=6),
    ]
    holds = [
        {"id": 1, "hold_type": "T", "target": 50, "pickup_lib": 3, "request_lib": 3, "requestor": 7,
         "request_time": D(2024, 1, 1), "frozen": True},
        {"id": 2, "hold_type": "T", "target": 60, "pickup_lib": 3, "request_lib": 3, "requestor": 7,
         "request_time": D(2024, 1, 1), "frozen": False},
        {"id": 3, "hold_type": "C", "target": 1, "pickup_lib": 3, "request_lib": 3, "requestor": 7,
         "request_time": D(2024, 1, 1), "frozen": False, "cancel_time": D(2024, 2, 1)},
    ]
    bibs = [{"id": 50, "marc": "<record/>", "active": True, "deleted": False, "edit_date": D(2020, 1, 1),
             "item_type": "a", "search_formats": [], "metarecord": 1, "tcn_source": "x", "tcn_value": "1",
             "isbn": ["0-306-40615-2"]},
            {"id": 60, "marc": "<record/>", "active": True, "deleted": False, "edit_date": D(2020, 1, 1),
             "item_type": "a", "search_formats": [], "metarecord": 2, "tcn_source": "x", "tcn_value": "2"}]
    call_numbers = [{"id": 100, "record": 50, "owning_lib": 3, "label": "600 A", "deleted": False,
                     "edit_date": D(2020, 1, 1)},
                    {"id": 101, "record": 60, "owning_lib": 6, "label": "700 B", "deleted": False,
                     "edit_date": D(2020, 1, 1)}]
    patrons = [{"id": 7, "home_ou": 6, "profile": 2, "profile_name": "Patron", "family_name": "Doe",
                "first_given_name": "Jo", "create_date": D(2020, 1, 1), "active": True, "deleted": False,
                "cards": [], "addresses": [], "stat_entries": [], "open_bills": []},
               {"id": 8, "home_ou": 6, "profile": 2, "profile_name": "Patron", "family_name": "Roe",
                "first_given_name": "Al", "create_date": D(2020, 1, 1), "active": False, "deleted": False,
                "cards": [], "addresses": [], "stat_entries": [], "open_bills": []}]
    order_lines = [{"id": 9, "lineitem": 1, "purchase_order": 1, "ordering_agency": 2, "bib_id": 50,
                    "state": "new", "owning_lib": 3, "copy_id": 1, "fund": 1, "fund_name": "Late fund"},
                   {"id": 3, "lineitem": 1, "purchase_order": 1, "ordering_agency": 2, "bib_id": 50,
                    "state": "new", "owning_lib": 3, "copy_id": 1, "fund": 2, "fund_name": "First fund"}]
    return write_tables(spark, scratch_dir, org_units=UNITS, copies=copies, loans=loans, holds=holds,
                        bib_records=bibs, call_numbers=call_numbers, patrons=patrons, order_lines=order_lines)


def test_modifier_exclusion_rules(spark, consortium):
    default = {r.copy_id for r in shared.eligible_copies(spark, consortium).collect()}
    assert default == {1, 4, 8}
    excluded = {r.copy_id for r in shared.eligible_copies(spark, consortium, exclude_mods=["DVD"]).collect()}
    assert excluded == {1, 2, 8}


def test_loan_stats_count_later_loans_and_use_null_for_none(spark, consortium):
    stats = {r.copy_id: r for r in snapshot.item_loan_stats(spark, consortium).collect()}
    assert set(stats) == {1}
    one = stats[1]
    assert one.all_circs == 3
    assert (one.monthly_circs, one.annual_circs) == (3, 3)
    assert one.last_circ == dt.date(2024, 6, 14) and one.last_checkin == dt.date(2024, 6, 15)
    old = snapshot.item_loan_stats(spark, consortium, as_of="2023-06-01").collect()
    assert [(r.copy_id, r.all_circs, r.monthly_circs, r.annual_circs) for r in old] == [(1, 1, 3, 4)]


def test_transactions_window_is_open_at_both_ends(spark, consortium):
    rows = sorted((r.copy_id, r.transaction_type, r.transaction_date) for r in
                  snapshot.transactions_feed(spark, consortium, as_of="2024-06-15").collect())
    assert rows == [(1, "renewal", D(2024, 6, 14, 10)), (7, "deleted", D(2024, 6, 14, 9))]


def test_fund_comes_from_lowest_order_line(spark, consortium):
    rows = {r.copy_id: r.fund for r in snapshot.item_details(spark, consortium).collect()}
    assert rows[1] == "First fund"


def test_lending_counts_reproduce_the_join_fan_out(spark, consortium):
    as_delivered = {r.CatalogueKey: r for r in lending.weekly_lending(spark, consortium).collect()}
    exact = {r.CatalogueKey: r for r in lending.weekly_lending(spark, consortium, exact=True).collect()}
    fanned, plain = as_delivered[60], exact[60]
    assert (plain.Loans, plain.Renewals, plain.CopiesOut, plain.Copies) == (2, 1, 3, 1)
    assert (fanned.Copies, fanned.Loans, fanned.Renewals, fanned.CopiesOut, fanned.CopiesOnOrder) == (6, 6, 6, 6, 6)


def test_branch_directory_address_picks(spark, consortium):
    rows = {r.Branch_Code: r for r in lending.branch_directory(spark, consortium).collect()}
    assert set(rows) == {"RDG-B"}
    b = rows["RDG-B"]
    assert b.Postal_Code == "333" and b.Address is None and b.User_Count == 1 and b.DateEnd == "06/15/2024"
    nvl = {r.Branch_Code: r for r in lending.branch_directory(spark, consortium, root="NVL").collect()}
    assert nvl["NVL-A"].Postal_Code == "111"
    assert nvl["NVL-A"].Address == "1 Main St Suite 2;Town;ZZ"
    assert set(nvl) == {"NVL-A", "NVL-A-BM"}


def test_hold_ratio_uses_a_tenth_when_no_copy_is_holdable(spark, consortium):
    rows = {r.id: r for r in hold_copy_ratio(read_tables(spark, consortium)).collect()}
    assert rows[50].hold_count == 1 and rows[50].copy_count == 7 and rows[50].hold_copy_ratio == round(1 / 7, 6)
    assert rows[60].hold_count == 1 and rows[60].copy_count == 0
    assert decimal.Decimal(str(rows[60].hold_copy_ratio)) == decimal.Decimal("10.0")


def test_popular_holds_count_a_missing_bib_once(spark, scratch_dir):
    copies = [_copy(1, call_number=102), _copy(2, call_number=103)]
    holds = [{"id": i, "hold_type": "T", "target": 70, "pickup_lib": 3, "request_lib": 3, "requestor": 7,
              "request_time": D(2024, 1, 1), "frozen": False} for i in (1, 2, 3)]
    call_numbers = [{"id": 102, "record": 70, "owning_lib": 3, "label": "650", "deleted": False,
                     "edit_date": D(2020, 1, 1)},
                    {"id": 103, "record": 70, "owning_lib": 3, "label": "651", "deleted": False,
                     "edit_date": D(2020, 1, 1)}]
    location = write_tables(spark, scratch_dir, org_units=UNITS, copies=copies, holds=holds,
                            call_numbers=call_numbers)
    # bib 70 has two call numbers but no catalogue row: the template joins call numbers through the bib
    v2 = [tuple(r) for r in acquisitions.popular_holds_v2(spark, location).collect()]
    assert v2 == []
    ratio = {r.id: r.hold_copy_ratio for r in acquisitions.hold_copy_ratio(spark, location).collect()}
    assert ratio == {70: 1.5}
    loose = [tuple(r) for r in acquisitions.popular_holds_v2(spark, location, min_ratio=1).collect()]
    assert loose == [(None, None, 1, 1.5)]


def test_scope_is_exact_on_deep_trees_and_ends_on_cycles(spark, scratch_dir):
    deep = [_unit(100 + i, 100 + i - 1 if i else None, f"D{i}") for i in range(12)]
    cycle = [_unit(200, 201, "C0"), _unit(201, 200, "C1"), _unit(202, 201, "C2")]
    location = write_tables(spark, scratch_dir, org_units=deep + cycle)
    below_d3 = sorted(r.id for r in shared.org_scope(spark, location, ["d3"]).collect())
    assert below_d3 == list(range(103, 112))
    assert sorted(r.id for r in shared.org_scope(spark, location, ["C1"]).collect()) == [200, 201, 202]


def test_holds_on_unknown_work_groups_are_dropped(spark, scratch_dir):
    """Both holds have a copy; only the first one's work group has a bib."""
    def hold(hid, target):
        return {"id": hid, "hold_type": "M", "target": target, "current_copy": 1, "requestor": 7, "pickup_lib": 3, "request_lib": 3,
                "request_time": D(2024, 6, 1), "frozen": False}
    folder = write_tables(
        spark, scratch_dir, org_units=UNITS, copies=[_copy(1)], holds=[hold(1, 500), hold(2, 999)],
        call_numbers=[{"id": 100, "record": 10, "owning_lib": 3, "label": "A", "deleted": False, "edit_date": D(2020, 1, 1)}],
        bib_records=[{"id": 10, "marc": "<record/>", "active": True, "deleted": False, "edit_date": D(2020, 1, 1), "item_type": "a",
                      "search_formats": [], "metarecord": 500, "tcn_source": "s", "tcn_value": "v"}])
    assert [r.hold_id for r in snapshot.resolve_hold_targets(spark, folder, org="NVL").collect()] == [1]
    assert [r.hold_count for r in snapshot.holds_feed(spark, folder, org="NVL").collect()] == [1]
    assert [r.hold_count for r in snapshot.holds_history(spark, folder, org="NVL").collect()] == [1]
    assert [r.hold_count for r in hold_copy_ratio(read_tables(spark, folder)).collect()] == [1]


def test_addresses_without_a_type_sort_by_id(spark, scratch_dir):
    units = [_unit(1, None, "CONS", holds=False), _unit(4, 1, "RDG", holds=False),
             _unit(6, 4, "RDG-B", addresses=[_address(5, None, "555"), _address(3, "Physical", "333")])]
    folder = write_tables(spark, scratch_dir, org_units=units)
    assert [r.Postal_Code for r in lending.branch_directory(spark, folder, root="RDG").collect()] == ["333"]


def test_labels_lose_all_white_space_at_their_ends(spark, scratch_dir):
    row = {"id": 1, "record": 1, "owning_lib": 3, "label": "\tQA 1 \n", "deleted": False, "edit_date": D(2020, 1, 1)}
    label = shared.call_number_labels(spark, write_tables(spark, scratch_dir, call_numbers=[row])).first()
    assert (label.label_snapshot, label.label_collection) == ("QA 1", "QA 1")
