"""Jobs over the stored geocoding, routing and weather responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import enrichment as enr
from lotwise.plans.warehouse_load import warehouse_for
from lotwise.plans.warehouse_store import WarehouseStore
from lotwise.session import read_table


def pick_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    return enr.pick_geocode(read_table(spark, data_dir, "geocode_responses"))


def suggest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return enr.suggest_cities(read_table(spark, data_dir, "geocode_responses"))


def parse_route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return enr.parse_route_responses(read_table(spark, data_dir, "route_responses"))


def parse_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return enr.parse_weather_responses(read_table(spark, data_dir, "weather_responses"))


def decode_weather_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather code seen in the stored responses with its text label."""
    codes = enr.parse_weather_responses(read_table(spark, data_dir, "weather_responses"))
    return (codes.groupBy("weather_code").agg(F.count(F.lit(1)).alias("observations"))
            .select("weather_code", enr.decode_weather_code(F.col("weather_code")).alias("label"),
                    "observations"))


def distance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse locations that enrichment left without road distances, with the reason."""
    return enr.distance_gaps(_locations(spark, data_dir), read_table(spark, data_dir, "geocode_responses"))


def _locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir).read("locations")


def alias_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    locs = _locations(spark, data_dir)
    return locs.select("location_id", "city_name",
                       enr.alias_city_weather(F.col("city_name")).alias("query"))


def enrich_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale-day weather per (location, date), upserted into the warehouse weather table."""
    return merge_sale_weather(warehouse_for(spark, data_dir), read_table(spark, data_dir, "weather_responses"))


def merge_sale_weather(store: WarehouseStore, responses: DataFrame) -> DataFrame:
    """Upsert what the stored responses say about every sale day of the warehouse; returns the weather table."""
    pairs = enr.sale_days(store.read("listing_facts"))
    obs = enr.parse_weather_responses(responses)
    found = (enr.weather_for_sales(pairs, store.read("locations"), obs)
             .where(F.col("temperature_c").isNotNull()))
    with store.batch():
        labels = store.replace("weather_labels", enr.upsert_weather_labels(store.read("weather_labels"), found), key=["condition_id"])
        rows = (found.withColumn("condition_label", enr.decode_weather_code(F.col("weather_code")))
                .join(labels, "condition_label", "left")
                .select("location_id", "weather_date", "temperature_c", "weather_code", "condition_id",
                        "condition_label"))
        return store.replace("weather", enr.merge_weather(store.read("weather"), rows), key=["location_id", "weather_date"])


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location and sale-date pairs still without weather after enrichment."""
    store = warehouse_for(spark, data_dir)
    weather = enrich_weather(spark, data_dir)
    pairs = enr.sale_days(store.read("listing_facts"))
    missing = pairs.join(weather.select("location_id", "weather_date"),
                         ["location_id", "weather_date"], "left_anti")
    return (missing.join(store.read("locations").select("location_id", "city_name"), "location_id")
            .select("location_id", "weather_date", "city_name",
                    enr.alias_city_weather(F.col("city_name")).alias("query")))


def weather_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location and sale-date pairs that no earlier weather run has stored yet."""
    store = warehouse_for(spark, data_dir)
    return enr.weather_to_look_up(enr.sale_days(store.read("listing_facts")), store.read("locations"),
                                  read_table(spark, data_dir, "weather_history"))
