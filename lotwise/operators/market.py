"""How the market moves: listings added, sold and on sale, day by day, and what speeds up a sale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.operators.enrichment import alias_city_weather, decode_weather_code, latest_observations, place_key


def daily_inventory(master: DataFrame, days: list[dt.date]) -> DataFrame:
    """New, sold and active listings and the active ones' median price, per day of ``days`` and city.

    A listing is active from the day it was first seen until the day before it
    was sold. Listings that share city, price and dates are counted once before
    they are spread over their days, so the work grows with distinct prices
    rather than with listings.
    """
    alike = master.groupBy("city_name", "price_cad", "scrape_date", "sold_date").agg(F.count("*").alias("n"))
    calendar = F.array(*[F.lit(d) for d in days]) if days else F.array().cast("array<date>")
    on_sale = F.filter(calendar, lambda d: (d >= F.col("scrape_date"))
                       & F.coalesce(d <= F.col("sold_date"), F.lit(True)))
    rows = alike.withColumn("snapshot_date", F.explode(on_sale))
    day = F.col("snapshot_date")
    active = F.coalesce(day < F.col("sold_date"), F.lit(True))

    def counted(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0)))

    return rows.groupBy("snapshot_date", "city_name").agg(
        counted(day == F.col("scrape_date")).alias("new_listings"),
        counted(day == F.col("sold_date")).alias("sold_listings"),
        counted(active).alias("active_listings"),
        F.percentile(F.when(active, F.col("price_cad")), 0.5, F.col("n")).alias("median_price"))


def ads_on_sale(listings: DataFrame) -> DataFrame:
    """The last row of every link with ``last_day``, the last day on which the ad is known to be up.

    That is the sale date of ads that vanished and the latest first sighting of
    all ``listings`` for those still up. Ads without either end are left out.
    """
    latest = (listings.groupBy("link_url_hash")
              .agg(F.max_by(F.struct(*listings.columns), "ingest_seq").alias("row")).select("row.*"))
    today = F.lit(listings.agg(F.max("scrape_date")).first()[0]).cast("date")
    last_day = (F.when(F.col("status").isin("SOLD", "RESHELVED"), F.col("sold_date"))
                .when(F.col("status").isin("ACTIVE", "ACTIVE_REPOST"), today))
    return latest.withColumn("last_day", last_day).where("scrape_date is not null and last_day is not null")


def time_to_sell_curve(listings: DataFrame) -> DataFrame:
    """Share of each model's cars still unsold after so many days (Kaplan-Meier estimate).

    Ads that are still up, or that went without a sale, count as unsold for as
    long as they were seen. Ads of the first crawl day are left out, as they
    may have been up before. Rows are counted per model and day first, so a
    popular model's window holds one row a day.
    """
    first_day = F.lit(listings.agg(F.min("scrape_date")).first()[0]).cast("date")
    days = F.datediff("last_day", "scrape_date").cast("int")
    counts = (ads_on_sale(listings).where(F.col("scrape_date") != first_day)
              .select("base_model", days.alias("days"), "status").where("days >= 1")
              .groupBy("base_model", "days").agg(F.count("*").alias("ads"), F.count_if(F.col("status") == "SOLD").alias("sold")))
    model = Window.partitionBy("base_model")
    return (counts.withColumn("at_risk", F.sum("ads").over(model.orderBy(F.desc("days"))))
            .withColumn("share_unsold", F.product(1 - F.col("sold") / F.col("at_risk")).over(model.orderBy("days")))
            .where("sold > 0").select("base_model", "days", "at_risk", "sold", "share_unsold"))


def weather_sale_rates(listings: DataFrame, observations: DataFrame) -> DataFrame:
    """How often an ad that is up sells on a day, per weather code of the ad's city and day.

    Both the first and the last day of an ad count. Ads aren't spread over their
    days: arrivals and departures are summed per place and day, and their
    running total is the number of ads up.
    """
    def change(day, up: int, sales):
        return F.struct(day.alias("day"), F.lit(up).alias("up"), sales.cast("int").alias("sales"))

    last_day, none = F.col("last_day"), F.lit(0)
    changes = (ads_on_sale(listings).where("last_day >= scrape_date")
               .select(place_key(alias_city_weather(F.col("city_name"))).alias("place"), F.inline(F.array(
                   change(F.col("scrape_date"), 1, none), change(last_day, 0, F.col("status") == "SOLD"),
                   change(F.date_add(last_day, 1), -1, none))))
               .groupBy("place", "day").agg(F.sum("up").alias("up"), F.sum("sales").alias("sales")))
    weather = latest_observations(observations).select(
        F.col("_qkey").alias("place"), F.col("weather_date").alias("day"), "temperature_c", "weather_code")
    up = F.sum(F.coalesce("up", none)).over(Window.partitionBy("place").orderBy("day"))
    days = (changes.join(weather, ["place", "day"], "full").withColumn("ads", up)
            .where("temperature_c is not null and ads > 0"))
    warmth = F.sum(F.col("temperature_c") * F.col("ads").cast("decimal(18,0)")).cast("double")
    return (days.groupBy("weather_code")
            .agg(F.sum("ads").alias("ad_days"), F.coalesce(F.sum("sales"), none).cast("long").alias("sales"), warmth.alias("_warmth"))
            .select("weather_code", decode_weather_code(F.col("weather_code")).alias("condition_label"), "ad_days", "sales",
                    (F.col("sales") / F.col("ad_days")).alias("sale_rate"), (F.col("_warmth") / F.col("ad_days")).alias("mean_temperature_c")))
