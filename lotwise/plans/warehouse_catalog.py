"""The warehouse declared in Spark's catalog: tables with defaults, and permanent views.

A declared table owns no copy of the data. Its partitions are the batches of
the stored table, added when a load has finished, so queries by name never
see half a load. Rows may also be inserted by SQL; they form batch 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.plans.warehouse_store import WarehouseStore

_LABEL = "id INT NOT NULL, label STRING NOT NULL DEFAULT 'UNKNOWN'"
_PLAIN_LABEL = "id INT NOT NULL, label STRING NOT NULL"
# Declared label tables, each a dimension of the stored ``dimensions`` table.
LABEL_TABLES = {
    "models": ("model", _LABEL), "years": ("year", _PLAIN_LABEL), "trims": ("trim", _LABEL), "statuses": ("status", _PLAIN_LABEL),
    "conditions": ("condition", _LABEL), "transmissions": ("transmission", _LABEL), "drivetrains": ("drivetrain", _LABEL),
    "body_styles": ("body_style", _LABEL), "colours": ("colour", _LABEL), "seats": ("seats", _LABEL),
}
# Declared table -> stored table and columns.
TABLES = {
    "locations": ("locations", "location_id INT NOT NULL, city_name STRING NOT NULL, distance_from_edmonton_km DOUBLE, "
                               "distance_from_calgary_km DOUBLE"),
    "vehicles": ("vehicles", "vehicle_id BIGINT NOT NULL, ingest_seq BIGINT, model_id INT, year_id INT, trim_id INT, "
                             "condition_id INT, transmission_id INT, drivetrain_id INT, body_style_id INT, colour_id INT, "
                             "seats_id INT, kilometres BIGINT"),
    "listings": ("listings", "listing_id BIGINT NOT NULL, vehicle_id BIGINT NOT NULL, location_id INT, ingest_seq BIGINT, "
                             "listing_title STRING, link_url_hash STRING, price_cad DECIMAL(15,2)"),
    "listing_status": ("listing_status", "status_record_id BIGINT NOT NULL, listing_id BIGINT NOT NULL, status_id INT, "
                                         "scrape_date DATE, sold_date DATE"),
    "rejected_rows": ("rejected_rows", "ingest_seq BIGINT, reject_reason STRING NOT NULL, source_file STRING, raw_title STRING, "
                                       "raw_price STRING, raw_kilometres STRING, raw_year STRING, raw_status STRING, "
                                       "raw_condition STRING, raw_transmission STRING, raw_city STRING, raw_scrape_date STRING, "
                                       "raw_sold_date STRING, batch_date DATE, loaded_at TIMESTAMP_NTZ"),
    "audit_log": ("audit_log", "audit_id BIGINT NOT NULL, table_name STRING NOT NULL, operation STRING NOT NULL, row_count BIGINT, "
                               "performed_by STRING, performed_at TIMESTAMP_NTZ"),
    "weather": ("weather", "location_id INT NOT NULL, weather_date DATE NOT NULL, temperature_c DECIMAL(5,2), weather_code INT, "
                           "condition_id INT, condition_label STRING"),
    "weather_conditions": ("weather_labels", "condition_id INT NOT NULL, condition_label STRING NOT NULL"),
}

LISTING_FEATURES_SQL = """
SELECT l.listing_id, model.label AS base_model, CAST(year.label AS INT) AS year, trim.label AS trim, v.kilometres, l.price_cad,
       place.city_name, place.distance_from_edmonton_km, place.distance_from_calgary_km, condition.label AS condition_label,
       status.label AS status_label, transmission.label AS transmission_type, drivetrain.label AS drivetrain_type,
       body_style.label AS body_style, colour.label AS colour, seats.label AS seats_count
FROM {db}.listings l
JOIN {db}.vehicles v ON v.vehicle_id = l.vehicle_id
JOIN {db}.listing_status s ON s.listing_id = l.listing_id
LEFT JOIN {db}.locations place ON place.location_id = l.location_id
LEFT JOIN {db}.statuses status ON status.id = s.status_id
LEFT JOIN {db}.models model ON model.id = v.model_id
LEFT JOIN {db}.years year ON year.id = v.year_id
LEFT JOIN {db}.trims trim ON trim.id = v.trim_id
LEFT JOIN {db}.conditions condition ON condition.id = v.condition_id
LEFT JOIN {db}.transmissions transmission ON transmission.id = v.transmission_id
LEFT JOIN {db}.drivetrains drivetrain ON drivetrain.id = v.drivetrain_id
LEFT JOIN {db}.body_styles body_style ON body_style.id = v.body_style_id
LEFT JOIN {db}.colours colour ON colour.id = v.colour_id
LEFT JOIN {db}.seats seats ON seats.id = v.seats_id
"""

DAYS_TO_SELL_SQL = """
SELECT f.*, s.scrape_date, s.sold_date, datediff(s.sold_date, s.scrape_date) AS days_to_sell
FROM {db}.listing_features f
JOIN {db}.listing_status s ON s.listing_id = f.listing_id
WHERE f.status_label = 'SOLD' AND s.sold_date IS NOT NULL
"""

UNKNOWN_FLAGS_SQL = """
SELECT *, unknown_transmission + unknown_drivetrain + unknown_seats + unknown_body_style + unknown_colour + unknown_trim
          AS unknown_score
FROM (SELECT listing_id, CAST(transmission_type <=> 'UNKNOWN' AS INT) AS unknown_transmission,
             CAST(drivetrain_type <=> 'UNKNOWN' AS INT) AS unknown_drivetrain, CAST(seats_count <=> 'UNKNOWN' AS INT) AS unknown_seats,
             CAST(body_style <=> 'UNKNOWN' AS INT) AS unknown_body_style, CAST(colour <=> 'UNKNOWN' AS INT) AS unknown_colour,
             CAST(trim <=> 'UNKNOWN' AS INT) AS unknown_trim
      FROM {db}.listing_features)
"""

VIEWS = {"listing_features": LISTING_FEATURES_SQL, "days_to_sell": DAYS_TO_SELL_SQL, "unknown_flags": UNKNOWN_FLAGS_SQL}


def create_warehouse(spark: SparkSession, store: WarehouseStore, database: str) -> list[str]:
    """Declare the warehouse of ``store`` as a new database; returns the names of its tables and views.

    The database must not exist yet. From then on every batch that this
    store object finishes shows up in it; call ``publish`` to take over batches that
    another process has loaded.
    """
    folder = f"{store.root}/_declared/{database}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    declared = {name: columns for name, (_, columns) in (LABEL_TABLES | TABLES).items()}
    for name, columns in declared.items():
        spark.sql(f"CREATE TABLE {database}.{name} ({columns}, created_at TIMESTAMP DEFAULT current_timestamp(), "
                  f"batch_id BIGINT DEFAULT 0) USING parquet PARTITIONED BY (batch_id) LOCATION '{folder}/{name}'")
    for name, query in VIEWS.items():
        spark.sql(f"CREATE VIEW {database}.{name} AS {query.format(db=database)}")
    publish(spark, store, database)
    store.on_finished(lambda: publish(spark, store, database))
    return [*declared, *VIEWS]


def publish(spark: SparkSession, store: WarehouseStore, database: str) -> None:
    """Bring the declared tables up to the batches that have finished."""
    stored = {name: store.folders("dimensions", f"dimension={dimension}") for name, (dimension, _) in LABEL_TABLES.items()}
    stored |= {name: store.folders(source) for name, (source, _) in TABLES.items()}
    for name, folders in stored.items():
        shown = {int(r.partition.removeprefix("batch_id=")) for r in spark.sql(f"SHOW PARTITIONS {database}.{name}").collect()} - {0}
        for batch in shown - folders.keys():
            spark.sql(f"ALTER TABLE {database}.{name} DROP PARTITION (batch_id={batch})")
        new = " ".join(f"PARTITION (batch_id={b}) LOCATION '{path}'" for b, path in folders.items() if b not in shown)
        if new:
            spark.sql(f"ALTER TABLE {database}.{name} ADD {new}")


def object_counts(spark: SparkSession, database: str) -> DataFrame:
    """Every declared table and view with the number of rows that it returns."""
    kinds = dict.fromkeys([*LABEL_TABLES, *TABLES], "table") | dict.fromkeys(VIEWS, "view")
    rows = [(name, kind, spark.table(f"{database}.{name}").count()) for name, kind in kinds.items()]
    return spark.createDataFrame(rows, "object_name string, kind string, rows long")
