"""Normalised warehouse load: label dimensions, three fact tables, key checks.

Dimensions map each label to a stable surrogate id: ids are handed out in
order of first appearance and never change, so a second load only appends
labels it has not seen. Each valid listing becomes one vehicle, one listing
and one status record, numbered in ingest order after the current maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.ordering import dense_sequence

# Dimension name -> column of the transformed listing that carries its label.
DIMENSIONS = {
    "model": "base_model", "year": "year", "trim": "trim", "location": "city_name",
    "status": "status", "condition": "condition", "transmission": "transmission",
    "drivetrain": "drivetrain", "body_style": "body_style", "colour": "colour",
    "seats": "seats",
}
DIMENSION_SCHEMA = "dimension string, id int, label string"

VEHICLE_COLUMNS = ["vehicle_id", "ingest_seq", "model_id", "year_id", "trim_id", "condition_id",
                   "transmission_id", "drivetrain_id", "body_style_id", "colour_id", "seats_id",
                   "kilometres"]
LISTING_COLUMNS = ["listing_id", "vehicle_id", "location_id", "ingest_seq", "listing_title",
                   "link_url_hash", "price_cad"]
STATUS_COLUMNS = ["status_record_id", "listing_id", "status_id", "scrape_date", "sold_date"]
FACT_COLUMNS = [
    "vehicle_id", "listing_id", "status_record_id", "ingest_seq", "model_id", "year_id",
    "trim_id", "location_id", "status_id", "condition_id", "transmission_id", "drivetrain_id",
    "body_style_id", "colour_id", "seats_id", "listing_title", "link_url_hash", "price_cad",
    "kilometres", "scrape_date", "sold_date",
]


def dimension_labels(valid: DataFrame) -> DataFrame:
    """(dimension, label, first_seq) for every label the listings use."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).cast("string").alias("label"))
                      for d, c in DIMENSIONS.items()])
    return (valid.select("ingest_seq", F.inline(pairs))
            .groupBy("dimension", "label").agg(F.min("ingest_seq").alias("first_seq")))


def new_dimension_rows(valid: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Dimension rows for the labels of ``valid`` that ``existing`` lacks, numbered after its largest ids."""
    spark = valid.sparkSession
    if existing is None:
        existing = spark.createDataFrame([], DIMENSION_SCHEMA)
    labels = dimension_labels(valid)
    fresh = labels.join(existing.select("dimension", "label"), ["dimension", "label"], "left_anti")
    top = existing.groupBy("dimension").agg(F.max("id").alias("_top"))
    order = Window.partitionBy("dimension").orderBy("first_seq", "label")
    return (fresh.join(top, "dimension", "left")
            .withColumn("id", (F.coalesce(F.col("_top"), F.lit(0)) + F.row_number().over(order))
                        .cast("int"))
            .select("dimension", "id", "label"))


def load_dimensions(valid: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """All dimension rows after loading ``valid``: existing rows plus new labels."""
    added = new_dimension_rows(valid, existing)
    return added if existing is None else existing.select("dimension", "id", "label").unionByName(added)


# Dimension tables up to this many rows are broadcast to the fact rows.
BROADCAST_MAX_LABELS = 2_000_000


def small_enough(dims: DataFrame, limit: int = BROADCAST_MAX_LABELS) -> bool:
    """Whether the dimension table is small enough to ship to every task (counting stops past the limit)."""
    return dims.limit(limit + 1).count() <= limit


def with_label_ids(valid: DataFrame, dims: DataFrame) -> DataFrame:
    """Replace each label by its dimension id.

    Dimensions are label vocabularies; when the whole dimension table is
    within ``BROADCAST_MAX_LABELS`` rows each lookup is a broadcast hash
    join and the fact rows are not shuffled. Otherwise the joins are left to
    the planner (shuffle joins, or broadcasts that adaptive execution
    chooses from runtime sizes).
    """
    wrap = F.broadcast if small_enough(dims) else (lambda df: df)
    out = valid
    for d, c in DIMENSIONS.items():
        ids = dims.where(F.col("dimension") == d).select(
            F.col("label").alias(f"_{d}_label"), F.col("id").alias(f"{d}_id"))
        out = out.join(wrap(ids), F.col(c).cast("string") == F.col(f"_{d}_label"), "left") \
                 .drop(f"_{d}_label")
    return out


def load_facts(valid: DataFrame, dims: DataFrame, vehicle_start: int = 1,
               listing_start: int = 1, status_start: int = 1) -> DataFrame:
    """One combined fact row per valid listing, with dimension ids and new keys."""
    with_ids = with_label_ids(valid, dims)
    numbered = dense_sequence(with_ids, "ingest_seq", "_n", start=0)
    return numbered.select(
        (F.col("_n") + vehicle_start).alias("vehicle_id"),
        (F.col("_n") + listing_start).alias("listing_id"),
        (F.col("_n") + status_start).alias("status_record_id"),
        "ingest_seq", "model_id", "year_id", "trim_id", "location_id", "status_id",
        "condition_id", "transmission_id", "drivetrain_id", "body_style_id", "colour_id",
        "seats_id", "listing_title", "link_url_hash", "price_cad", "kilometres",
        "scrape_date", "sold_date")


def split_facts(facts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The vehicles, listings and listing-status tables of combined fact rows."""
    return (facts.select(*VEHICLE_COLUMNS), facts.select(*LISTING_COLUMNS),
            facts.select(*STATUS_COLUMNS))


def check_keys(dims: DataFrame, vehicles: DataFrame, listings: DataFrame,
               status: DataFrame) -> DataFrame:
    """Orphan foreign keys and repeated primary or unique keys, one row each."""
    parts = []
    refs = [(vehicles, "vehicles", f"{d}_id", d) for d in DIMENSIONS if d not in ("location", "status")]
    refs += [(listings, "listings", "location_id", "location"),
             (status, "listing_status", "status_id", "status")]
    for table, name, key, dim in refs:
        target = dims.where(F.col("dimension") == dim).select(F.col("id").alias("_id"))
        orphans = table.join(target, F.col(key) == F.col("_id"), "left_anti")
        parts.append(orphans.groupBy(key).count().select(
            F.lit("orphan").alias("kind"), F.lit(name).alias("table_name"),
            F.lit(key).alias("key_name"), F.col(key).cast("string").alias("key_value"),
            F.col("count").alias("rows")))
    for table, name, key, target, target_key in [
            (listings, "listings", "vehicle_id", vehicles, "vehicle_id"),
            (status, "listing_status", "listing_id", listings, "listing_id")]:
        orphans = table.join(target.select(F.col(target_key).alias("_k")),
                             F.col(key) == F.col("_k"), "left_anti")
        parts.append(orphans.groupBy(key).count().select(
            F.lit("orphan").alias("kind"), F.lit(name).alias("table_name"),
            F.lit(key).alias("key_name"), F.col(key).cast("string").alias("key_value"),
            F.col("count").alias("rows")))
    for table, name, keys in [(vehicles, "vehicles", ["vehicle_id"]),
                              (listings, "listings", ["listing_id"]),
                              (status, "listing_status", ["status_record_id"])]:
        for key in keys:
            parts.append(table.groupBy(key).count().where(F.col("count") > 1).select(
                F.lit("duplicate").alias("kind"), F.lit(name).alias("table_name"),
                F.lit(key).alias("key_name"), F.col(key).cast("string").alias("key_value"),
                F.col("count").alias("rows")))
    for key in ["id", "label"]:
        parts.append(dims.groupBy("dimension", key).count().where(F.col("count") > 1).select(
            F.lit("duplicate").alias("kind"), F.concat(F.lit("dim_"), F.col("dimension")).alias("table_name"),
            F.lit(key).alias("key_name"), F.col(key).cast("string").alias("key_value"),
            F.col("count").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upsert_facts(current: DataFrame | None, valid: DataFrame, dims: DataFrame) -> DataFrame:
    """Merge valid listings into facts keyed by link hash.

    For a hash seen several times the row with the largest ingest_seq sets
    the values; ids belong to the hash and are assigned once, in order of
    the first row of each new hash, after the current maximum. A stored row
    from a later ingest_seq than the batch's stays.
    """
    latest = (valid.groupBy("link_url_hash")
              .agg(F.max_by(F.struct(*valid.columns), F.col("ingest_seq")).alias("r"),
                   F.min("ingest_seq").alias("_first_seq"))
              .select("r.*", "_first_seq"))
    if current is not None:
        stored = current.select("link_url_hash", F.col("ingest_seq").alias("_stored_seq"))
        latest = (latest.join(stored, "link_url_hash", "left")
                  .where(F.col("ingest_seq") >= F.coalesce("_stored_seq", "ingest_seq")).drop("_stored_seq"))
    with_ids = with_label_ids(latest, dims)
    if current is None:
        fresh = dense_sequence(with_ids.select("link_url_hash", "_first_seq"), "_first_seq", "_n", start=1)
        keyed = fresh.select("link_url_hash", F.col("_n").alias("vehicle_id"),
                             F.col("_n").alias("listing_id"), F.col("_n").alias("status_record_id"))
    else:
        known = current.select("link_url_hash", "vehicle_id", "listing_id", "status_record_id")
        new_hashes = with_ids.select("link_url_hash", "_first_seq").join(known, "link_url_hash", "left_anti")
        top = current.agg(F.max("vehicle_id"), F.max("listing_id"), F.max("status_record_id")).first()
        fresh = dense_sequence(new_hashes, "_first_seq", "_n", start=0)
        keyed = known.unionByName(fresh.select(
            "link_url_hash", (F.col("_n") + (top[0] or 0) + 1).alias("vehicle_id"),
            (F.col("_n") + (top[1] or 0) + 1).alias("listing_id"),
            (F.col("_n") + (top[2] or 0) + 1).alias("status_record_id")))
    merged = with_ids.join(keyed, "link_url_hash")
    if current is not None:
        # Hashes not in this batch keep their current fact row.
        untouched = current.join(with_ids.select("link_url_hash"), "link_url_hash", "left_anti")
        merged = merged.select(*current.columns).unionByName(untouched)
    return merged


def table_changes(before: DataFrame, after: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """How ``after`` differs from ``before``: ``key``, ``operation`` and ``changed_columns`` (alphabetical).

    ``key`` is unique in both. Two nulls are equal, a null and a value differ.
    Rows that are the same have no row; inserted and deleted ones name no columns.
    """
    left = before.select(F.col(key).alias("_key"), F.struct(*columns).alias("_old"))
    both = left.join(after.select(key, F.struct(*columns).alias("_new")), F.col("_key") == F.col(key), "full")
    differs = F.array_compact(F.array(*[
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in sorted(columns)]))
    operation = (F.when(F.col("_key").isNull(), "INSERT").when(F.col(key).isNull(), "DELETE")
                 .when(F.size(differs) > 0, "UPDATE"))
    return (both.select(F.coalesce(key, "_key").alias(key), operation.alias("operation"),
                        F.when(operation == "UPDATE", differs).alias("changed_columns"))
            .where(F.col("operation").isNotNull()))
