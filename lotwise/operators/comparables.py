"""The most similar cars that were sold, as evidence for a price quote.

Cars of one model and year are numbered by odometer. A request finds its own
place in that order, and its neighbours are the cars with the next numbers:
an equi-join on single rows, however popular the model. Only the first few cars of each
odometer reading can ever be among the nearest, so a model's rows are
bounded by its distinct readings before they are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.text import strip
from lotwise.session import broadcast_if_small, materialize, run_folder

# Labels that stand for many unlike models.
MIXED_MODELS = ["OTHER", "UNKNOWN"]


def latest_sales(listings: DataFrame) -> DataFrame:
    """The last row of every link among the 'SOLD' listings."""
    return (listings.where(F.col("status") == "SOLD").groupBy("link_url_hash")
            .agg(F.max_by(F.struct(*listings.columns), "ingest_seq").alias("row")).select("row.*"))


def comparable_sales(requests: DataFrame, sold: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sold cars nearest to each request: same model, then year, then odometer, then first in the file.

    Requests without model, year or odometer have no rows, nor have those for a
    mixed label such as 'OTHER'. Models match ignoring case and surrounding white space.
    """
    folder = run_folder(requests.sparkSession, "comparables")
    model = F.upper(strip(F.col("base_model")))
    named = model.isNotNull() & ~model.isin(*MIXED_MODELS) & F.col("year").isNotNull() & F.col("kilometres").isNotNull()
    first_of_reading = F.row_number().over(Window.partitionBy("model", "year", "kilometres").orderBy("ingest_seq"))
    cars = materialize(
        sold.where(named).select(model.alias("model"), "year", "kilometres", "ingest_seq", "price_cad",
                                 F.datediff("sold_date", "scrape_date").alias("days_to_sell"))
        .withColumn("nth", first_of_reading).where(F.col("nth") <= k).drop("nth"), f"{folder}/cars")
    asked = requests.where(named).select("request_id", model.alias("model"), F.col("year").alias("asked_year"),
                                         F.col("kilometres").alias("asked_km"))

    # The years to look in: from the nearest on, until they hold k cars together.
    years = cars.groupBy("model", "year").agg(F.count("*").alias("cars"))
    nearer = Window.partitionBy("model", "asked_year").orderBy("years_apart").rangeBetween(Window.unboundedPreceding, -1)
    wanted = (asked.select("model", "asked_year").distinct().join(years, "model")
              .withColumn("years_apart", F.abs(F.col("year") - F.col("asked_year")))
              .withColumn("nearer", F.coalesce(F.sum("cars").over(nearer), F.lit(0))).where(F.col("nearer") < k))
    probes = asked.join(broadcast_if_small(wanted.select("model", "asked_year", "year", "years_apart")), ["model", "asked_year"])

    # Cars and asked odometer readings in one order; a reading's place is the number of cars below it.
    readings = probes.select("model", "year", F.col("asked_km").alias("kilometres")).distinct()
    in_order = (Window.partitionBy("model", "year").orderBy("kilometres", F.col("ingest_seq").asc_nulls_first())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    line = materialize(cars.unionByName(readings, allowMissingColumns=True)
                       .withColumn("place", F.count("ingest_seq").over(in_order)), f"{folder}/line")
    # Cars below lie in falling order of odometer, but equal readings count from the first in the file, so some more are asked.
    around = F.explode(F.sequence(F.col("place") - (2 * k - 2), F.col("place") + k)).alias("place")
    near = (line.where("ingest_seq is null").select("model", "year", F.col("kilometres").alias("asked_km"), around)
            .join(line.where("ingest_seq is not null"), ["model", "year", "place"]))
    car = F.struct(F.abs(F.col("kilometres") - F.col("asked_km")).alias("km_apart"), "ingest_seq", "kilometres", "price_cad", "days_to_sell")
    nearest = near.groupBy("model", "year", "asked_km").agg(F.slice(F.array_sort(F.collect_list(car)), 1, k).alias("found"))

    rank = F.row_number().over(Window.partitionBy("request_id").orderBy("years_apart", "km_apart", "ingest_seq"))
    return (probes.join(nearest, ["model", "year", "asked_km"]).select("request_id", "year", "years_apart", F.inline("found"))
            .withColumn("rank", rank).where(F.col("rank") <= k)
            .select("request_id", "rank", "ingest_seq", "year", "kilometres", "price_cad", "days_to_sell"))
