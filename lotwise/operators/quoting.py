"""Checks of price-quote requests against the quote form's limits.

A request passes when its year is 1990-2025, its odometer 0-500,000 km,
its city is given, each fixed-choice category is one the form offers, and
its base model and trim are among those seen in training. The reason
column names the first failing check, so a batch can be screened before
it is scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import broadcast_if_small

YEAR_RANGE = (1990, 2025)
KM_RANGE = (0, 500_000)
# Colours are offered with or without the word EXTERIOR.
COLOURS = ["WHITE", "BLACK", "SILVER", "GREY", "BLUE", "RED", "BROWN", "BEIGE", "BURGUNDY", "GOLD", "GREEN", "OFF-WHITE",
           "ORANGE", "OTHER", "PURPLE", "TAN", "TEAL", "YELLOW", "UNKNOWN"]
# The fixed choices the quote form offers for each category.
FORM_CHOICES = {
    "condition": ["USED", "DAMAGED", "LEASE TAKEOVER", "SALVAGE"],
    "transmission": ["AUTOMATIC", "MANUAL", "SEMI-AUTOMATIC", "OTHER", "UNKNOWN"],
    "drivetrain": ["ALL-WHEEL DRIVE (AWD)", "FOUR-WHEEL DRIVE (4WD)", "4 X 4", "FRONT-WHEEL DRIVE (FWD)",
                   "REAR-WHEEL DRIVE (RWD)", "OTHER", "UNKNOWN"],
    "body_style": ["SUV, CROSSOVER", "SEDAN", "PICKUP TRUCK", "HATCHBACK",
                   "MINIVAN, VAN", "COUPE (2 DOOR)", "WAGON", "CONVERTIBLE", "OTHER"],
    "colour": COLOURS + [f"{colour} EXTERIOR" for colour in COLOURS],
    "seats": ["5 SEATS", "7 SEATS", "4 SEATS", "6 SEATS", "8 SEATS",
              "2 SEATS", "3 SEATS", "OTHER SEATS", "UNKNOWN"],
}


def validate_quote_requests(requests: DataFrame, vocabulary: DataFrame | None = None,
                            choices: dict = FORM_CHOICES) -> DataFrame:
    """Requests with ``valid`` and the first failing check as ``reason`` (null when valid).

    ``vocabulary`` holds the training rows' ``base_model`` and ``trim``
    columns; without it those two are only required to be present.
    """
    rows = requests
    known_model, known_trim = F.col("base_model").isNotNull(), F.col("trim").isNotNull()
    if vocabulary is not None:
        models = vocabulary.select(F.col("base_model").alias("_m")).distinct().withColumn("_mk", F.lit(True))
        trims = vocabulary.select(F.col("trim").alias("_t")).distinct().withColumn("_tk", F.lit(True))
        rows = (rows.join(broadcast_if_small(models), F.col("base_model") == F.col("_m"), "left")
                .join(broadcast_if_small(trims), F.col("trim") == F.col("_t"), "left"))
        known_model = F.coalesce(F.col("_mk"), F.lit(False))
        known_trim = F.coalesce(F.col("_tk"), F.lit(False))
    checks = [
        ("city required", F.col("city_name").isNull() | (F.trim(F.col("city_name")) == "")),
        ("year out of range", ~F.coalesce(F.col("year").between(*YEAR_RANGE), F.lit(False))),
        ("kilometres out of range", ~F.coalesce(F.col("kilometres").between(*KM_RANGE), F.lit(False))),
        ("base_model not offered", ~known_model),
        ("trim not offered", ~known_trim),
    ]
    for col, allowed in choices.items():
        checks.append((f"{col} not offered", ~F.coalesce(F.col(col).isin(allowed), F.lit(False))))
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return rows.select("request_id", reason.alias("reason"), reason.isNull().alias("valid"))


# Asking-price strategies: name and multiplier of the market price.
STRATEGIES = [("Quick Sale", "0.90"), ("Balanced", "1.00"), ("Max Profit", "1.08")]


def pricing_strategies(quotes: DataFrame, strategies: list[tuple[str, str]] = STRATEGIES) -> DataFrame:
    """Three asking prices per priced quote, with their signed difference from the market price.

    Money is computed in decimals, so 24,500 gives exactly 22,050, 24,500 and 26,460.
    """
    priced = quotes.where(F.col("predicted_price").isNotNull())
    market = F.col("predicted_price").cast("decimal(15,2)")
    rows = F.array(*[F.struct(F.lit(n).alias("strategy"),
                              F.round(market * F.lit(m).cast("decimal(4,2)"), 2).alias("asking"))
                     for n, m in strategies])
    return priced.select("request_id", "predicted_price", F.inline(rows)).select(
        "request_id", "strategy", F.col("predicted_price").alias("market_price"),
        F.col("asking").cast("double").alias("asking_price"),
        (F.col("asking") - market).cast("double").alias("difference"))
