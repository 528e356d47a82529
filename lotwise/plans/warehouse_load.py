"""The warehouse batch and the views that read it.

``load_warehouse`` runs the whole batch: repost marking and cleaning of the
master file, typing, validation with quarantine, the constraint check,
dimensions, facts, road distances and the audit log. Rejects are written
first and survive a failed load; everything else is one batch, which readers
see when it has finished, so a failed load can simply be run again. The typed listings are written once and re-read, so
the repost matching (the only Python step) runs once per batch.

Analytics jobs read a loaded warehouse through ``warehouse_for``, which
loads the input folder once per Spark application and reuses the tables.
"""

from __future__ import annotations

import getpass
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import enrichment, quality, warehouse
from lotwise.plans import master_file
from lotwise.plans.warehouse_store import WarehouseStore
from lotwise.session import read_table, run_folder, stable_folder


class ConstraintViolation(RuntimeError):
    """Raised when valid rows would break a warehouse constraint."""


LOCATION_COLUMNS = ["location_id", "city_name", "distance_from_edmonton_km",
                    "distance_from_calgary_km"]
AUDIT_SCHEMA = ("audit_id bigint, table_name string, operation string, row_count bigint, "
                "performed_by string, performed_at timestamp_ntz")


@dataclass
class LoadResult:
    store: WarehouseStore
    summary: DataFrame


def locations_of(dims: DataFrame) -> DataFrame:
    return dims.where(F.col("dimension") == "location").select(
        F.col("id").alias("location_id"), F.col("label").alias("city_name"),
        F.lit(None).cast("double").alias("distance_from_edmonton_km"),
        F.lit(None).cast("double").alias("distance_from_calgary_km"))


def audit_rows(store: WarehouseStore, changes: list[tuple[str, str, int]], user: str) -> DataFrame:
    spark = store.spark
    current = store.read("audit_log")
    top = (current.agg(F.max("audit_id")).first()[0] or 0) if current is not None else 0
    rows = [(top + i + 1, t, op, int(n), user) for i, (t, op, n) in enumerate(changes) if n > 0]
    return (spark.createDataFrame(rows, "audit_id bigint, table_name string, operation string, "
                                        "row_count bigint, performed_by string")
            .withColumn("performed_at", F.localtimestamp()))


def _load_valid(spark: SparkSession, data_dir: str, store: WarehouseStore, valid: DataFrame, valid_rows: int) -> None:
    """Write the dimensions, facts, distances and audit records of one load."""
    changes: list[tuple[str, str, int]] = []
    if valid_rows:
        store.append("dimensions", warehouse.new_dimension_rows(valid, store.read("dimensions")), by=("dimension",))
        added = {r[0]: r[1] for r in store.added("dimensions").groupBy("dimension").count().collect()}
        changes += [(f"dim_{d}", "INSERT", added.get(d, 0)) for d in warehouse.DIMENSIONS]
        dims = store.read("dimensions")
        facts_before = store.read("listing_facts")
        keys = ["vehicle_id", "listing_id", "status_record_id"]
        starts = [(top or 0) + 1 for top in facts_before.agg(*map(F.max, keys)).first()] if facts_before is not None else [1, 1, 1]
        # One wide row per listing, which analytics read instead of joining the three fact tables.
        store.append("listing_facts", warehouse.load_facts(valid, dims, *starts))
        for name, rows in zip(["vehicles", "listings", "listing_status"], warehouse.split_facts(store.added("listing_facts"))):
            store.append(name, rows)
            changes.append((name, "INSERT", valid_rows))
        # New location labels join the table without distances.
        locs, before_known = locations_of(dims), 0
        if store.exists("locations"):
            stored = store.read("locations")
            before_known = stored.where(F.col("distance_from_edmonton_km").isNotNull()).count()
            locs = stored.unionByName(locs.join(stored.select("location_id"), "location_id", "left_anti"))
        enriched = enrichment.enrich_distances(
            locs, read_table(spark, data_dir, "geocode_responses"), read_table(spark, data_dir, "route_responses"))
        locs = store.replace("locations", enriched.select(*LOCATION_COLUMNS), key=["location_id"])
        after_known = locs.where(F.col("distance_from_edmonton_km").isNotNull()).count()
        changes.append(("dim_location", "UPDATE", after_known - before_known))
    store.append("audit_log", audit_rows(store, changes, getpass.getuser()))


def load_warehouse(spark: SparkSession, data_dir: str, store: WarehouseStore,
                   on_violation: str = "log", master: DataFrame | None = None) -> LoadResult:
    """Run the warehouse batch over the input folder into ``store``.

    ``master`` takes the place of the folder's ``listing_master`` table.

    Valid rows that break a warehouse constraint are written to the
    ``constraint_violations`` table. With ``on_violation="fail"`` the batch
    then stops before any dimension or fact is written (rejects are kept);
    with ``"log"`` the load goes on and the violations stay on record. A load
    that stopped or broke off can be run again: it leaves no repeated rows.
    """
    listings = master_file.transformed(spark, data_dir) if master is None else master_file.typed_listings(master)
    typed = store.replace("staging_listings", listings)
    # Row counts of the batch in one pass over the staged rows.
    input_rows, valid_rows = typed.agg(F.count(F.lit(1)), F.count_if(quality.all_pass())).first()
    rejected_rows = input_rows - valid_rows
    store.append("rejected_rows", quality.unrecorded_rejects(quality.reject_listings(typed), store.read("rejected_rows")))
    valid = quality.validate_listings(typed)
    violations = store.replace("constraint_violations", quality.check_constraints(valid))
    if on_violation == "fail" and violations.limit(1).count() > 0:
        raise ConstraintViolation("valid rows break warehouse constraints; facts not written")

    with store.batch():
        _load_valid(spark, data_dir, store, valid, valid_rows)

    counts = {
        "input_rows": input_rows, "valid_rows": valid_rows, "rejected_rows": rejected_rows,
    }
    for name, item in [("vehicles", "vehicles"), ("listings", "listings"),
                       ("listing_status", "status_records")]:
        t = store.read(name)
        counts[item] = t.count() if t is not None else 0
    locs = store.read("locations")
    counts["locations_with_distance"] = (
        locs.where(F.col("distance_from_edmonton_km").isNotNull()
                   & F.col("distance_from_calgary_km").isNotNull()).count() if locs is not None else 0)
    dims = store.read("dimensions")
    dim_counts = {r[0]: r[1] for r in dims.groupBy("dimension").count().collect()} if dims is not None else {}
    for d in warehouse.DIMENSIONS:
        counts[f"dim_{d}"] = dim_counts.get(d, 0)
    summary = spark.createDataFrame(list(counts.items()), "item string, value bigint")
    return LoadResult(store, summary)


_LOADED: dict[tuple[str, str], WarehouseStore] = {}


def warehouse_for(spark: SparkSession, data_dir: str) -> WarehouseStore:
    """The warehouse loaded from ``data_dir``, built once per Spark application."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _LOADED:
        store = WarehouseStore(spark, stable_folder(spark, "warehouse", data_dir))
        load_warehouse(spark, data_dir, store)
        _LOADED[key] = store
    return _LOADED[key]


def fresh_warehouse(spark: SparkSession) -> WarehouseStore:
    return WarehouseStore(spark, run_folder(spark, "warehouse"))


def feature_view(store: WarehouseStore) -> DataFrame:
    """One row per loaded listing with dimension labels, price, odometer and distances.

    Reads the wide ``listing_facts`` table (each row already links its
    vehicle, listing and status record), so only the dimension lookups
    remain, and those are broadcast when the dimension table is small.
    """
    dims = store.read("dimensions")
    facts = store.read("listing_facts")
    locations = store.read("locations")

    wrap = F.broadcast if warehouse.small_enough(dims) else (lambda df: df)

    def labels(d: str, name: str):
        return wrap(dims.where(F.col("dimension") == d).select(F.col("id").alias(f"{d}_id"),
                                                               F.col("label").alias(name)))
    out = facts.join(wrap(locations.withColumnRenamed("city_name", "_loc")), "location_id", "left")
    for d, name in [("model", "base_model"), ("year", "_year"), ("trim", "trim"),
                    ("condition", "condition_label"), ("status", "status_label"),
                    ("transmission", "transmission_type"), ("drivetrain", "drivetrain_type"),
                    ("body_style", "body_style"), ("colour", "colour"), ("seats", "seats_count"),
                    ("location", "city_name")]:
        out = out.join(labels(d, name), f"{d}_id", "left")
    return out.select(
        "listing_id", "base_model", F.col("_year").cast("int").alias("year"), "trim",
        "kilometres", "price_cad", "city_name", "distance_from_edmonton_km",
        "distance_from_calgary_km", "condition_label", "status_label", "transmission_type",
        "drivetrain_type", "body_style", "colour", "seats_count",
        "scrape_date", "sold_date", "location_id", "link_url_hash")


FEATURE_COLUMNS = ["listing_id", "base_model", "year", "trim", "kilometres", "price_cad", "city_name",
                   "distance_from_edmonton_km", "distance_from_calgary_km", "condition_label",
                   "status_label", "transmission_type", "drivetrain_type", "body_style", "colour",
                   "seats_count"]
