"""Cleaning of the master listing table before it is typed and loaded.

Steps, in order: placeholders for missing detail attributes, split of the
model text into year, base model and trim, and binning of rare categories
into 'OTHER'. Rare values are counted before validation and before any
upper-casing of locations, as the warehouse batch expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.text import (digits_only_long, iso_date, money, strict_int_or_zero,
                                    strip, upper_or_unknown)
from lotwise.session import broadcast_if_small, materialize, run_folder

# Detail attributes whose missing values get the 'Unknown' placeholder.
FILL_COLUMNS = ["condition", "transmission", "drivetrain", "seats", "body_style", "colour", "model"]
# Columns binned to 'OTHER' when a value is seen fewer than RARE_MIN_COUNT times.
RARE_COLUMNS = ["base_model", "trim", "city_name"]
RARE_MIN_COUNT = 10
# Categorical columns that are trimmed and upper-cased for loading.
UPPER_COLUMNS = ["status", "condition", "transmission", "drivetrain", "seats",
                 "body_style", "colour", "city_name", "base_model", "trim"]
# A door-count suffix such as ", 4 doors" at the end of a body style.
DOOR_SUFFIX = r"(?i),\s*(?:\d+|OTHER)\s+DOORS?$"
TITLE_MAX = 500

CLEAN_COLUMNS = [
    "ingest_seq", "listing_title", "price_cad", "link", "city_name", "scrape_date",
    "status", "sold_date", "condition", "kilometres", "transmission", "drivetrain",
    "seats", "body_style", "colour", "year", "trim", "base_model",
]
TRANSFORMED_COLUMNS = [
    "ingest_seq", "listing_title", "price_cad", "kilometres", "year", "link_url_hash",
    "city_name", "scrape_date", "sold_date", "status", "condition", "transmission",
    "drivetrain", "seats", "body_style", "colour", "base_model", "trim",
]


def fill_unknown(df: DataFrame, columns: list[str] = FILL_COLUMNS) -> DataFrame:
    """Replace null detail attributes with 'Unknown'; other text is kept."""
    return df.fillna("Unknown", subset=[c for c in columns if c in df.columns])


def split_model(df: DataFrame) -> DataFrame:
    """Add year, base_model and trim parsed from the model text."""
    model = F.col("model")
    year = F.when(model.rlike(r"^\d{4}"), F.regexp_extract(model, r"^(\d{4})", 1).cast("int"))
    base_pat = r"^\d{4}\s+(.*?)(?:,|$)"
    base = F.when(model.rlike(base_pat), F.upper(strip(F.regexp_extract(model, base_pat, 1))))
    trim_pat = r",\s*(.*)$"
    trim = F.when(model.rlike(trim_pat), F.upper(strip(F.regexp_extract(model, trim_pat, 1)))) \
        .otherwise(F.lit("UNKNOWN"))
    return df.withColumn("year", year).withColumn("base_model", base).withColumn("trim", trim)


def bin_rare_categories(df: DataFrame, columns: list[str] = RARE_COLUMNS,
                        min_count: int = RARE_MIN_COUNT) -> DataFrame:
    """Collapse values seen fewer than ``min_count`` times (and nulls) into 'OTHER'.

    The values of all binned columns are counted in one pass (an unpivot
    and a partial aggregation). The frequent values (at most rows /
    min_count, in practice the vocabulary) are written once and broadcast
    after a size check, so the rows are not shuffled by a skewed key such as
    a model that holds a tenth of all ads.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("string").alias("_value"))
                      for c in columns])
    frequent = (df.select(F.inline(pairs)).where(F.col("_value").isNotNull())
                .groupBy("_col", "_value").count().where(F.col("count") >= min_count)
                .select("_col", "_value"))
    frequent = materialize(frequent, run_folder(df.sparkSession, "frequent_values"))
    out = df
    for c in columns:
        flag = f"_keep_{c}"
        keep = frequent.where(F.col("_col") == c).select(F.col("_value").alias(c), F.lit(True).alias(flag))
        out = out.join(broadcast_if_small(keep), on=c, how="left")
        out = out.withColumn(c, F.when(F.col(flag), F.col(c)).otherwise(F.lit("OTHER"))).drop(flag)
    return out


def clean_listings(marked: DataFrame) -> DataFrame:
    """The cleaned listing file: placeholders filled, model split, rare values binned."""
    split = split_model(fill_unknown(marked))
    return bin_rare_categories(split).select(*CLEAN_COLUMNS)


def parse_kilometres(df: DataFrame) -> DataFrame:
    """Odometer read two ways: digits-only (matching) and strict integer (loading)."""
    return df.select("ingest_seq",
                     digits_only_long(F.col("kilometres")).alias("km_match"),
                     strict_int_or_zero(F.col("kilometres")).alias("km_load"))


def transform_listings(clean: DataFrame) -> DataFrame:
    """Type and normalise cleaned listings for loading."""
    body = strip(F.regexp_replace(F.col("body_style"), DOOR_SUFFIX, ""))
    cols = {
        "ingest_seq": F.col("ingest_seq"),
        "listing_title": F.substring(F.col("listing_title"), 1, TITLE_MAX),
        "price_cad": money(F.col("price_cad")),
        "kilometres": strict_int_or_zero(F.col("kilometres")),
        "year": F.coalesce(F.col("year").cast("int"), F.lit(0)),
        "link_url_hash": F.sha2(F.coalesce(F.col("link"), F.lit("nan")), 256),
        "scrape_date": iso_date(F.col("scrape_date")),
        "sold_date": iso_date(F.col("sold_date")),
    }
    for c in UPPER_COLUMNS:
        cols[c] = upper_or_unknown(body if c == "body_style" else F.col(c))
    return clean.select(*[cols[c].alias(c) for c in TRANSFORMED_COLUMNS])


# Categorical columns of the cleaned file profiled by distinct-value counts.
PROFILE_COLUMNS = ["city_name", "condition", "transmission", "drivetrain", "seats",
                   "body_style", "colour", "year", "trim", "base_model"]
