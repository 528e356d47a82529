"""Model views over the warehouse feature view.

The feature view has one row per loaded listing. These views select the
sales and training rows the models read; all are projections and filters
that stay inside one stage, apart from the earliest crawl date, a single
value computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC_FEATURES = ["kilometres", "year", "distance_from_edmonton_km", "distance_from_calgary_km"]
CATEGORICAL_FEATURES = ["base_model", "trim", "city_name", "condition_label", "transmission_type",
                        "drivetrain_type", "body_style", "colour", "seats_count"]
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
FEATURE_COLUMNS = ["listing_id", "base_model", "year", "trim", "kilometres", "price_cad", "city_name",
                   "distance_from_edmonton_km", "distance_from_calgary_km", "condition_label",
                   "status_label", "transmission_type", "drivetrain_type", "body_style", "colour",
                   "seats_count"]
FAST_SALE_DAYS = 7


def days_to_sell(features: DataFrame) -> DataFrame:
    """'SOLD' listings with a sale date and the whole days between first seen and sold."""
    sold = features.where((F.col("status_label") == "SOLD") & F.col("sold_date").isNotNull())
    keep = [c for c in FEATURE_COLUMNS] + ["scrape_date", "sold_date"]
    if "location_id" in features.columns:
        keep.append("location_id")
    return sold.select(*keep, F.datediff("sold_date", "scrape_date").cast("int").alias("days_to_sell"))


def sale_speed_cohort(sales: DataFrame, status: DataFrame) -> DataFrame:
    """Sales up for at least a day that were not already up on the first crawl day."""
    first_day = status.agg(F.min("scrape_date")).first()[0]
    rows = sales.where(F.col("days_to_sell") >= 1)
    if first_day is not None:
        rows = rows.where(~F.coalesce(F.col("scrape_date") == F.lit(first_day), F.lit(False)))
    return rows.select(*FEATURE_COLUMNS, "scrape_date", "days_to_sell")


def unknown_flags(features: DataFrame) -> DataFrame:
    """0/1 flags of 'UNKNOWN' attributes and their sum, a completeness score."""
    flags = {"unknown_transmission": "transmission_type", "unknown_drivetrain": "drivetrain_type",
             "unknown_seats": "seats_count", "unknown_body_style": "body_style",
             "unknown_colour": "colour", "unknown_trim": "trim"}
    cols = {k: F.coalesce((F.col(v) == "UNKNOWN").cast("int"), F.lit(0)) for k, v in flags.items()}
    score = sum(cols.values(), F.lit(0))
    return features.select("listing_id", *[c.alias(k) for k, c in cols.items()],
                           score.cast("int").alias("unknown_score"))


def city_group(city: F.Column) -> F.Column:
    return (F.when(city.contains("EDMONTON"), F.lit("Edmonton"))
            .when(city.contains("CALGARY"), F.lit("Calgary")).otherwise(F.lit("Other Alberta")))


def year_band(year: F.Column) -> F.Column:
    return (F.when(year < 2010, F.lit("Before 2010")).when(year < 2015, F.lit("2010-2014"))
            .when(year < 2020, F.lit("2015-2019")).otherwise(F.lit("2020+")))


def segment_labels(features: DataFrame) -> DataFrame:
    """City group and model-year band of each listing."""
    return features.select("listing_id", city_group(F.col("city_name")).alias("city_group"),
                           year_band(F.col("year")).alias("year_band"))


def price_training_set(features: DataFrame) -> DataFrame:
    """Sold listings with known price and distances: 13 features and the price."""
    rows = features.where((F.col("status_label") == "SOLD") & F.col("price_cad").isNotNull()
                          & F.col("distance_from_edmonton_km").isNotNull()
                          & F.col("distance_from_calgary_km").isNotNull())
    return rows.select("listing_id", *MODEL_FEATURES, F.col("price_cad").cast("double").alias("price"))


def fast_sale_label(cohort: DataFrame, days: int = FAST_SALE_DAYS) -> DataFrame:
    """The sale cohort with known days and distances, labelled fast (<= ``days``) or slow."""
    rows = cohort.where(F.col("days_to_sell").isNotNull()
                        & F.col("distance_from_edmonton_km").isNotNull()
                        & F.col("distance_from_calgary_km").isNotNull())
    return rows.select("listing_id", *MODEL_FEATURES, F.col("price_cad").cast("double").alias("price"),
                       "days_to_sell", (F.col("days_to_sell") <= days).cast("int").alias("fast_sale"))
