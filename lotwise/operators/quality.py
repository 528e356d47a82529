"""Validation of typed listings, quarantine of failures and load constraints.

Seven range and vocabulary rules decide whether a row may be loaded. Every
rule is a boolean column, so one pass computes all of them; rejected rows
keep the text of their first failing rule and their values as text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.text import strip

from lotwise.operators.cleaning import TRANSFORMED_COLUMNS


@dataclass(frozen=True)
class Rule:
    reason: str
    passes: Column


# Odometer values that sellers type instead of a real reading.
KM_PLACEHOLDERS = [1, 99, 123, 1234, 12345, 111111, 123456, 999999]
VALID_STATUSES = ["SOLD", "ACTIVE", "ACTIVE_REPOST", "RESHELVED"]
VALID_CONDITIONS = ["USED", "DAMAGED", "SALVAGE", "LEASE TAKEOVER", "UNKNOWN"]
VALID_TRANSMISSIONS = ["AUTOMATIC", "MANUAL", "SEMI-AUTOMATIC", "OTHER", "UNKNOWN"]


def validation_rules() -> list[Rule]:
    """The seven rules, in the order that decides a rejected row's reason."""
    price, km, year = F.col("price_cad"), F.col("kilometres"), F.col("year")
    return [
        Rule("Price_CAD out of range", price.between(1, 10_000_000)),
        Rule("Kilometres out of range", km.between(0, 2_000_000)),
        Rule("Kilometres is a placeholder", ~km.isin(KM_PLACEHOLDERS)),
        Rule("Year out of range", year.between(1900, 2027)),
        Rule("Status invalid", F.col("status").isin(VALID_STATUSES)),
        Rule("Condition invalid", F.col("condition").isin(VALID_CONDITIONS)),
        Rule("Transmission invalid", F.col("transmission").isin(VALID_TRANSMISSIONS)),
    ]


def _passes(rule: Rule) -> Column:
    return F.coalesce(rule.passes, F.lit(False))


def all_pass(rules: list[Rule] | None = None) -> Column:
    rules = rules or validation_rules()
    out = F.lit(True)
    for r in rules:
        out = out & _passes(r)
    return out


def validate_listings(transformed: DataFrame) -> DataFrame:
    """Rows passing every rule."""
    return transformed.where(all_pass())


def first_failure(rules: list[Rule] | None = None) -> Column:
    rules = rules or validation_rules()
    out = F.lit(None).cast("string")
    for r in reversed(rules):
        out = F.when(~_passes(r), F.lit(r.reason)).otherwise(out)
    return out


def reject_listings(transformed: DataFrame, source_file: str = "listing_master") -> DataFrame:
    """Rows failing at least one rule, with the first reason and values as text."""
    def txt(c: str) -> Column:
        return F.col(c).cast("string")
    return (transformed.where(~all_pass())
            .select(
                "ingest_seq",
                first_failure().alias("reject_reason"),
                F.lit(source_file).alias("source_file"),
                F.col("listing_title").alias("raw_title"),
                txt("price_cad").alias("raw_price"),
                txt("kilometres").alias("raw_kilometres"),
                txt("year").alias("raw_year"),
                F.col("status").alias("raw_status"),
                F.col("condition").alias("raw_condition"),
                F.col("transmission").alias("raw_transmission"),
                F.col("city_name").alias("raw_city"),
                F.date_format("scrape_date", "yyyy-MM-dd").alias("raw_scrape_date"),
                F.date_format("sold_date", "yyyy-MM-dd").alias("raw_sold_date"),
                F.current_date().alias("batch_date"),
                F.localtimestamp().alias("loaded_at")))


def unrecorded_rejects(rejects: DataFrame, recorded: DataFrame | None) -> DataFrame:
    """``rejects`` without those that an earlier attempt of the same day has already recorded."""
    if recorded is None:
        return rejects
    what = [c for c in rejects.columns if c != "loaded_at"]
    return (rejects.select(*what).subtract(recorded.where(F.col("batch_date") == F.current_date()).select(*what))
            .withColumn("loaded_at", F.localtimestamp()))


def rule_failure_counts(transformed: DataFrame) -> DataFrame:
    """Rows failing each rule, plus rows passed and rejected overall."""
    rules = validation_rules()
    aggs = [F.sum(F.when(~_passes(r), 1).otherwise(0)).cast("bigint").alias(f"r{i}")
            for i, r in enumerate(rules)]
    aggs.append(F.sum(F.when(all_pass(rules), 1).otherwise(0)).cast("bigint").alias("passed"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    totals = transformed.agg(*aggs)
    items = [F.struct(F.lit(r.reason).alias("item"), F.coalesce(F.col(f"r{i}"), F.lit(0)).alias("rows"))
             for i, r in enumerate(rules)]
    passed = F.coalesce(F.col("passed"), F.lit(0))
    items.append(F.struct(F.lit("passed").alias("item"), passed.alias("rows")))
    items.append(F.struct(F.lit("rejected").alias("item"), (F.col("total") - passed).alias("rows")))
    return totals.select(F.inline(F.array(*items))).select(
        "item", F.col("rows").cast("bigint").alias("rows"))


# Category labels that must not be blank in the warehouse.
LABEL_COLUMNS = ["base_model", "trim", "city_name", "status", "condition", "transmission",
                 "drivetrain", "body_style", "colour", "seats"]


def check_constraints(valid: DataFrame) -> DataFrame:
    """One row per (ingest_seq, check) that would break a warehouse constraint."""
    blank_label = F.lit(False)
    for c in LABEL_COLUMNS:
        blank_label = blank_label | F.col(c).isNull() | (strip(F.col(c)) == "")
    blank_label = blank_label | F.col("year").isNull()
    checks = [
        ("title_blank", F.col("listing_title").isNull() | (strip(F.col("listing_title")) == "")),
        ("scrape_date_missing", F.col("scrape_date").isNull()),
        ("scrape_date_before_2020", F.col("scrape_date") < F.lit("2020-01-01").cast("date")),
        ("sold_before_scrape", F.col("sold_date") < F.col("scrape_date")),
        ("label_blank", blank_label),
        ("hash_length", F.length(F.col("link_url_hash")) != 64),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return (valid.select("ingest_seq", F.explode(F.array_compact(flags)).alias("check")))


__all__ = ["TRANSFORMED_COLUMNS", "validate_listings", "reject_listings",
           "rule_failure_counts", "check_constraints", "validation_rules"]
