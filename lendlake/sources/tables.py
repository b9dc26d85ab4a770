"""Declared schemas and a lazy reader for the library tables.

Every table is read with an explicit schema (no inference), so a scan only
touches the columns a plan asks for and filters reach the Parquet reader.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

ADDRESS = (
    "struct<id: bigint, address_type: string, street1: string, street2: string, "
    "city: string, state: string, post_code: string>"
)
STAT_ENTRY = "struct<stat_cat: bigint, entry: bigint, value: string>"

SCHEMAS: dict[str, str] = {
    "org_units": (
        "id bigint, parent_ou bigint, ou_type bigint, ou_type_name string, can_have_vols boolean, "
        f"shortname string, name string, addresses array<{ADDRESS}>, "
        "workstations array<struct<id: bigint, name: string>>"
    ),
    "patrons": (
        "id bigint, home_ou bigint, profile bigint, profile_name string, family_name string, "
        "first_given_name string, day_phone string, evening_phone string, email string, "
        "create_date timestamp_ntz, active boolean, deleted boolean, "
        "cards array<struct<id: bigint, barcode: string, active: boolean>>, "
        f"addresses array<{ADDRESS}>, stat_entries array<{STAT_ENTRY}>, "
        "open_bills array<struct<xact: bigint, balance_owed: decimal(8,2)>>"
    ),
    "bib_records": (
        "id bigint, marc string, active boolean, deleted boolean, edit_date timestamp_ntz, "
        "title string, author string, publisher string, pubdate string, isbn array<string>, "
        "tcn_source string, tcn_value string, item_type string, item_lang string, "
        "search_formats array<string>, metarecord bigint"
    ),
    "call_numbers": (
        "id bigint, record bigint, owning_lib bigint, label string, prefix_label string, "
        "suffix_label string, deleted boolean, edit_date timestamp_ntz"
    ),
    "copies": (
        "id bigint, call_number bigint, circ_lib bigint, location bigint, location_name string, "
        "location_circulate boolean, location_holdable boolean, status bigint, status_name string, "
        "status_holdable boolean, barcode string, circ_modifier string, price decimal(8,2), "
        "floating bigint, circulate boolean, holdable boolean, deleted boolean, "
        "create_date timestamp_ntz, edit_date timestamp_ntz, dummy_title string, "
        "dummy_author string, legacy_circ_count bigint, "
        "notes array<struct<id: bigint, title: string, value: string>>, parts array<bigint>, "
        f"stat_entries array<{STAT_ENTRY}>"
    ),
    "loans": (
        "id bigint, target_copy bigint, usr bigint, circ_lib bigint, checkin_lib bigint, "
        "workstation bigint, parent_circ bigint, xact_start timestamp_ntz, "
        "xact_finish timestamp_ntz, due_date timestamp_ntz, checkin_time timestamp_ntz, "
        "phone_renewal boolean, desk_renewal boolean, opac_renewal boolean, aged boolean"
    ),
    "patron_births": "patron bigint, birth_year bigint",
    "archived_loan_patrons": "loan bigint, home_ou bigint, profile bigint, profile_name string, birth_year bigint",
    "holds": (
        "id bigint, hold_type string, target bigint, current_copy bigint, requestor bigint, "
        "pickup_lib bigint, request_lib bigint, fulfillment_lib bigint, request_time timestamp_ntz, "
        "capture_time timestamp_ntz, fulfillment_time timestamp_ntz, cancel_time timestamp_ntz, "
        "frozen boolean"
    ),
    "order_lines": (
        "id bigint, lineitem bigint, purchase_order bigint, ordering_agency bigint, bib_id bigint, "
        "state string, owning_lib bigint, copy_id bigint, fund bigint, fund_name string"
    ),
    "desk_activity": (
        "id bigint, kind string, event_time timestamp_ntz, org_unit bigint, copy bigint, "
        "hold_transit boolean, source_lib bigint, noncat_type bigint, noncat_type_name string"
    ),
    "trigger_events": (
        "id bigint, event_def bigint, event_def_name string, state string, error_output bigint, "
        "add_time timestamp_ntz"
    ),
    "service_logs": "file string, line_no bigint, line string",
    "host_samples": (
        "host string, ts timestamp_ntz, cpu_user bigint, cpu_nice bigint, cpu_system bigint, "
        "cpu_idle bigint, cpu_iowait bigint, cpu_irq bigint, cpu_softirq bigint, cpu_steal bigint, "
        "meminfo array<struct<key: string, kb: bigint>>, processes array<string>"
    ),
}


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one table, `<location>/<name>.parquet`, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{location.rstrip('/')}/{name}.parquet")


class LibraryTables:
    """The bundle of library tables under one location, each read lazily once."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_table(self, name: str, df: DataFrame) -> "LibraryTables":
        """A bundle over the same location with one table replaced (for example by a persisted subset)."""
        other = LibraryTables(self.spark, self.location)
        other.__dict__.update({k: v for k, v in self.__dict__.items() if k in SCHEMAS})
        other.__dict__[name] = df
        return other

    @cached_property
    def org_units(self) -> DataFrame:
        return read_table(self.spark, self.location, "org_units")

    @cached_property
    def patrons(self) -> DataFrame:
        return read_table(self.spark, self.location, "patrons")

    @cached_property
    def bib_records(self) -> DataFrame:
        return read_table(self.spark, self.location, "bib_records")

    @cached_property
    def call_numbers(self) -> DataFrame:
        return read_table(self.spark, self.location, "call_numbers")

    @cached_property
    def copies(self) -> DataFrame:
        return read_table(self.spark, self.location, "copies")

    @cached_property
    def loans(self) -> DataFrame:
        return read_table(self.spark, self.location, "loans")

    @cached_property
    def patron_births(self) -> DataFrame:
        return read_table(self.spark, self.location, "patron_births")

    @cached_property
    def archived_loan_patrons(self) -> DataFrame:
        return read_table(self.spark, self.location, "archived_loan_patrons")

    @cached_property
    def holds(self) -> DataFrame:
        return read_table(self.spark, self.location, "holds")

    @cached_property
    def order_lines(self) -> DataFrame:
        return read_table(self.spark, self.location, "order_lines")

    @cached_property
    def desk_activity(self) -> DataFrame:
        return read_table(self.spark, self.location, "desk_activity")

    @cached_property
    def trigger_events(self) -> DataFrame:
        return read_table(self.spark, self.location, "trigger_events")

    @cached_property
    def service_logs(self) -> DataFrame:
        return read_table(self.spark, self.location, "service_logs")

    @cached_property
    def host_samples(self) -> DataFrame:
        return read_table(self.spark, self.location, "host_samples")


def read_tables(spark: SparkSession, location: str) -> LibraryTables:
    """All library tables stored as Parquet under `location`."""
    return LibraryTables(spark, location)
