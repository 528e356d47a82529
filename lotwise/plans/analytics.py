"""Warehouse jobs and analytics over the loaded warehouse.

The warehouse jobs run the batch load on an empty warehouse. The views and
profiles read the warehouse that ``warehouse_for`` loads once per Spark
application from the input folder, the way reporting jobs read a loaded
warehouse instead of re-running its load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.ordering import dense_sequence_by_text
from lotwise.operators import comparables, enrichment, market, metrics, profiling, quality, warehouse
from lotwise.operators.features import (days_to_sell as days_to_sell_view, fast_sale_label as label_view,
                                        price_training_set as training_view, sale_speed_cohort as cohort_view,
                                        segment_labels as segments_view, unknown_flags as flags_view,
                                        CATEGORICAL_FEATURES, FEATURE_COLUMNS)
from lotwise.plans import master_file
from lotwise.plans.collection import collection_run
from lotwise.plans.warehouse_catalog import create_warehouse, object_counts
from lotwise.plans.warehouse_load import (feature_view, fresh_warehouse, locations_of, load_warehouse, warehouse_for)
from lotwise.plans.warehouse_store import WarehouseStore
from lotwise.session import broadcast_if_small, kept_folder, read_table, run_folder


# ---- warehouse load -------------------------------------------------------

def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole warehouse batch on an empty warehouse; one summary row per item."""
    return load_warehouse(spark, data_dir, fresh_warehouse(spark)).summary


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension rows (dimension, id, label) after loading the valid listings."""
    return warehouse_for(spark, data_dir).read("dimensions").select("dimension", "id", "label")


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined fact rows of the load: linked ids, dimension ids and values."""
    return warehouse_for(spark, data_dir).read("listing_facts").select(*warehouse.FACT_COLUMNS)


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan foreign keys and repeated keys of the loaded warehouse."""
    s = warehouse_for(spark, data_dir)
    return warehouse.check_keys(s.read("dimensions"), s.read("vehicles"), s.read("listings"),
                                s.read("listing_status"))


def audit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit log of one batch load on an empty warehouse."""
    store = fresh_warehouse(spark)
    load_warehouse(spark, data_dir, store)
    return store.read("audit_log")


def build_warehouse(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Declare a new warehouse database, load it with weather, and count what each table and view returns."""
    from lotwise.plans.enrichment import merge_sale_weather
    database = database or f"listings_{uuid.uuid4().hex}"
    store = fresh_warehouse(spark)
    create_warehouse(spark, store, database)
    load_warehouse(spark, data_dir, store)
    merge_sale_weather(store, read_table(spark, data_dir, "weather_responses"))
    return object_counts(spark, database)


def crawl_to_warehouse(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """From the stored crawl to the loaded warehouse: every loaded listing with its features and dates.

    A run with a name can be started again after a failure, in any application: it
    goes on after the last stage that finished. Without a name every run is new.
    """
    store = WarehouseStore(spark, kept_folder(spark, "crawl", f"{data_dir} {run}")) if run else fresh_warehouse(spark)
    if not store.exists("tracked_master"):
        store.replace("tracked_master", collection_run(spark, data_dir))
    if not store.exists("listing_facts"):
        tracked = store.read("tracked_master").withColumn("price_cad", F.col("price_cad").cast("decimal(15,2)"))
        as_text = tracked.select(*[F.col(c).cast("string").alias(c) for c in tracked.columns])
        numbered = dense_sequence_by_text(as_text, "link", "ingest_seq", run_folder(spark, "links"))
        load_warehouse(spark, data_dir, store, master=numbered)
    columns = [c for c in FEATURE_COLUMNS if c != "listing_id"]
    return feature_view(store).select("link_url_hash", *columns, "scrape_date", "sold_date")


def distance_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distance lookups that a new warehouse needs: its locations before any distance is known."""
    dims = warehouse_for(spark, data_dir).read("dimensions")
    return enrichment.distance_worklist(locations_of(dims))


def enrich_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every warehouse location with its road distances from the two hubs."""
    return warehouse_for(spark, data_dir).read("locations")


def upsert_listing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts after loading the valid listings twice, merged on the link hash."""
    store = WarehouseStore(spark, run_folder(spark, "upsert"))
    typed = store.replace("staging", master_file.transformed(spark, data_dir))
    valid = quality.validate_listings(typed)
    dims = store.replace("dimensions", warehouse.load_dimensions(valid))
    facts = None
    for _ in range(2):
        dims = store.replace("dimensions", warehouse.load_dimensions(valid, dims))
        facts = store.replace("facts", warehouse.upsert_facts(facts, valid, dims))
    return facts.select("link_url_hash", "vehicle_id", "listing_id", "status_record_id", "ingest_seq",
                        "price_cad", "kilometres", "status", "scrape_date", "sold_date")


# ---- views ----------------------------------------------------------------

def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature view with dates and location id kept for the later views."""
    return feature_view(warehouse_for(spark, data_dir))


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model feature view, also registered as the SQL view ``listing_features``."""
    view = features(spark, data_dir).select(*FEATURE_COLUMNS)
    view.createOrReplaceTempView("listing_features")
    return view


def days_to_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated sales with their days on sale; registered as the view ``days_to_sell``."""
    view = days_to_sell_view(features(spark, data_dir)).drop("location_id")
    view.createOrReplaceTempView("days_to_sell")
    return view


def weather_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from lotwise.plans.enrichment import enrich_weather
    return enrich_weather(spark, data_dir)


def days_to_sell_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated sale with the sale-day temperature and weather label."""
    sales = days_to_sell_view(features(spark, data_dir))
    weather = weather_table(spark, data_dir).select(
        "location_id", F.col("weather_date").alias("sold_date"), "temperature_c", "weather_code",
        F.col("condition_label").alias("_weather_label"))
    # A day's sales of one large city share a key; a broadcast leaves them where they are.
    joined = sales.join(broadcast_if_small(weather), ["location_id", "sold_date"], "left")
    return joined.select("listing_id", "days_to_sell", "sold_date", "city_name", "temperature_c",
                         "weather_code", F.col("_weather_label").alias("condition_label"))


def sale_speed_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    store = warehouse_for(spark, data_dir)
    return cohort_view(days_to_sell_view(feature_view(store)), store.read("listing_status"))


def unknown_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    view = flags_view(features(spark, data_dir))
    view.createOrReplaceTempView("unknown_flags")
    return view


def segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments_view(features(spark, data_dir))


def price_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_view(features(spark, data_dir))


def fast_sale_label(spark: SparkSession, data_dir: str) -> DataFrame:
    store = warehouse_for(spark, data_dir)
    return label_view(cohort_view(days_to_sell_view(feature_view(store)), store.read("listing_status")))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five similar sold cars for every quote request, with their prices and days to sell."""
    return comparables.comparable_sales(read_table(spark, data_dir, "quote_requests"),
                                        comparables.latest_sales(_valid_listings(spark, data_dir)))


def _valid_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_listings(warehouse_for(spark, data_dir).read("staging_listings"))


def time_to_sell_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the share of cars still unsold after each number of days."""
    return market.time_to_sell_curve(_valid_listings(spark, data_dir))


def weather_sale_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind of weather, how often an ad that is up sells on a day."""
    observations = enrichment.parse_weather_responses(read_table(spark, data_dir, "weather_responses"))
    return market.weather_sale_rates(_valid_listings(spark, data_dir), observations)


# ---- profiles -------------------------------------------------------------

def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(features(spark, data_dir).select(*FEATURE_COLUMNS))


def describe_target(spark: SparkSession, data_dir: str) -> DataFrame:
    price = profiling.describe(price_training_set(spark, data_dir), "price", "price")
    days = profiling.describe(fast_sale_label(spark, data_dir), "days_to_sell", "days_to_sell")
    return price.unionByName(days)


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    train = price_training_set(spark, data_dir)
    labelled = fast_sale_label(spark, data_dir)
    parts = [profiling.histogram(train, "price", 50, cap=80000.0),
             profiling.histogram(train, "year", 30),
             profiling.histogram(train, "kilometres", 50),
             profiling.histogram(labelled, "days_to_sell", 36)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_balance(fast_sale_label(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.threshold_sweep(fast_sale_label(spark, data_dir))


def days_to_sell_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.ecdf(days_to_sell(spark, data_dir), "days_to_sell")


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_values(features(spark, data_dir), CATEGORICAL_FEATURES)


# ---- stand-in scores for the metric jobs ----------------------------------

def _model_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows with the mean price of their base model as the prediction."""
    train = price_training_set(spark, data_dir)
    means = train.groupBy("base_model").agg(F.avg("price").alias("predicted"))
    # One row per model: broadcast, since a popular model holds a large share of the rows.
    return train.join(broadcast_if_small(means), "base_model", "left")


def _model_share_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast-sale rows with their base model's fast share as the probability."""
    rows = fast_sale_label(spark, data_dir)
    shares = rows.groupBy("base_model").agg(F.avg(F.col("fast_sale").cast("double")).alias("probability"))
    return (rows.join(broadcast_if_small(shares), "base_model", "left")
            .withColumn("predicted_class", (F.col("probability") > 0.5).cast("int")))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _model_mean_scores(spark, data_dir)
    seg = segments_view(features(spark, data_dir)).select("listing_id", "year_band")
    scored = scored.join(seg, "listing_id")
    overall = metrics.regression_metrics(scored, "price", "predicted").select(
        F.lit("all").alias("group"), "rows", "r2", "mae", "rmse")
    bands = metrics.regression_metrics(scored, "price", "predicted", ["year_band"]).select(
        F.col("year_band").alias("group"), "rows", "r2", "mae", "rmse")
    return overall.unionByName(bands)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_metrics(_model_share_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_model_share_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(_model_share_scores(spark, data_dir))


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.residual_summary(_model_mean_scores(spark, data_dir))


def subgroup_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _model_mean_scores(spark, data_dir)
    seg = segments_view(features(spark, data_dir)).select("listing_id", "city_group", "year_band")
    return metrics.subgroup_errors(scored.join(seg, "listing_id"), ["city_group", "year_band"])
