"""Repost detection: a car sold yesterday or today that comes back as a new ad.

The rules score a (new, sold) pair on odometer, title, price and colour and
accept a score of 60 or more. Title, price and colour together give at most
45 points, so no pair reaches 60 without odometer points, and odometer
points need both readings known and at most 999 km apart. That makes a
lossless blocking key: (title year, brand, sale day, odometer bucket of
1,000 km). Each new ad is joined only to the three neighbouring buckets of
its own block, never to all sold ads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.similarity import title_ratio
from lotwise.functions.text import digits_only_long, iso_date, number_or_null, number_or_zero, strip
from lotwise.session import broadcast_if_small, materialize, run_folder

# Brands recognised in titles, tested as substrings in this order.
REPOST_BRANDS = [
    "ford", "chev", "gmc", "dodge", "ram", "toyota", "honda", "nissan", "mazda",
    "vw", "volkswagen", "bmw", "mercedes", "audi", "kia", "hyundai", "jeep",
    "subaru", "lexus", "acura", "infiniti", "tesla", "porsche", "land rover",
]
YEAR_PATTERN = r"\b(19|20)\d{2}\b"
MATCH_THRESHOLD = 60
KM_BUCKET = 1000


def lower_title(title: Column) -> Column:
    """Lower-cased title with a missing title spelled 'nan'."""
    return F.lower(F.coalesce(title, F.lit("nan")))


def title_year(title: Column) -> Column:
    """First four-digit 19xx/20xx year in the title, else '0000'."""
    t = lower_title(title)
    return F.when(t.rlike(YEAR_PATTERN), F.regexp_extract(t, YEAR_PATTERN, 0)).otherwise("0000")


def title_brand(title: Column, brands: list[str] = REPOST_BRANDS) -> Column:
    """First brand of the list found as a substring of the title, else 'unknown'.

    The list is searched in order, so 'ram' in 'frame' counts as a brand,
    exactly as a substring test does.
    """
    t = lower_title(title)
    return F.coalesce(*[F.when(F.instr(t, F.lit(b)) > 0, F.lit(b)) for b in brands], F.lit("unknown"))


def _as_date(df: DataFrame, name: str) -> Column:
    # Text dates are parsed as yyyy-MM-dd; date columns are taken as they are.
    if dict(df.dtypes)[name] == "date":
        return F.col(name)
    return iso_date(F.col(name))


def repost_candidates(master: DataFrame) -> DataFrame:
    """Rows that may be reposts ('new') and rows they may repeat ('sold').

    ``today`` is the latest first-seen date of the file; new ads are active
    ads first seen today, sold ads vanished on or after the day before.
    Only that one date reaches the driver.
    """
    dated = master.withColumn("scrape_dt", _as_date(master, "scrape_date")) \
                  .withColumn("sold_dt", _as_date(master, "sold_date"))
    today = dated.agg(F.max("scrape_dt")).first()[0]
    if today is None:
        return dated.where(F.lit(False)).withColumn("role", F.lit(None).cast("string"))
    role = (F.when((F.col("status") == "Active") & (F.col("scrape_dt") == F.lit(today)), "new")
            .when((F.col("status") == "Sold") & (F.col("sold_dt") >= F.date_sub(F.lit(today), 1)), "sold"))
    return dated.withColumn("role", role).where(F.col("role").isNotNull())


def _scored_side(df: DataFrame, prefix: str, key: str) -> DataFrame:
    colour = F.lower(strip(F.col("colour")))
    colour = F.when(colour.isin("n/a", "pending", "nan"), None).otherwise(colour)
    return df.select(
        F.col(key).alias(f"{prefix}_seq"),
        lower_title(F.col("listing_title")).alias(f"{prefix}_title"),
        title_year(F.col("listing_title")).alias(f"{prefix}_year"),
        title_brand(F.col("listing_title")).alias(f"{prefix}_brand"),
        digits_only_long(F.col("kilometres")).alias(f"{prefix}_km"),
        number_or_zero(F.col("price_cad").cast("string")).alias(f"{prefix}_price"),
        colour.alias(f"{prefix}_colour"),
        F.col("scrape_dt").alias(f"{prefix}_scrape"),
        F.col("sold_dt").alias(f"{prefix}_sold"),
    )


def candidate_pairs(candidates: DataFrame, key: str = "ingest_seq") -> DataFrame:
    """All (new, sold) pairs that can reach the threshold, via the blocking key.

    The key is (title year, sale day, 1,000 km bucket); a known brand is a
    further equality, while a new ad without a known brand probes every
    brand. Each new ad probes two sale days and three buckets, so a new ad
    meets only the sold ads within 1,000 km of its own odometer.
    """
    new = _scored_side(candidates.where(F.col("role") == "new"), "n", key) \
        .where(F.col("n_km").isNotNull() & F.col("n_scrape").isNotNull())
    sold = _scored_side(candidates.where(F.col("role") == "sold"), "s", key) \
        .where(F.col("s_km").isNotNull() & F.col("s_sold").isNotNull()) \
        .withColumn("s_bucket", F.floor(F.col("s_km") / KM_BUCKET))
    # Each new ad probes the sale days 0 and 1 before it and the neighbouring buckets.
    probes = new.withColumn("p_day", F.explode(F.array(
        F.col("n_scrape"), F.date_sub(F.col("n_scrape"), 1)))) \
        .withColumn("p_bucket", F.explode(F.array(
            *[F.floor(F.col("n_km") / KM_BUCKET) + d for d in (-1, 0, 1)])))
    keys = [F.col("n_year") == F.col("s_year"), F.col("p_day") == F.col("s_sold"),
            F.col("p_bucket") == F.col("s_bucket")]
    known = probes.where(F.col("n_brand") != "unknown").join(
        sold, keys + [F.col("n_brand") == F.col("s_brand")])
    unknown = probes.where(F.col("n_brand") == "unknown").join(sold, keys)
    pairs = known.unionByName(unknown)
    return pairs.where(F.abs(F.col("n_km") - F.col("s_km")) < KM_BUCKET)


def _km_points() -> tuple[Column, Column]:
    diff = F.abs(F.col("n_km") - F.col("s_km"))
    exact = (diff == 0) & (F.col("n_km") % KM_BUCKET != 0)
    km_pts = (F.when(diff == 0, F.when(F.col("n_km") % KM_BUCKET == 0, 30).otherwise(60))
              .when(diff < 1000, 40).when(diff > 5000, -100).otherwise(0))
    return F.coalesce(km_pts, F.lit(0)), F.coalesce(exact, F.lit(False))


def _price_colour_points() -> Column:
    ratio = F.try_divide(F.col("n_price"), F.col("s_price"))
    price_pts = F.when(F.col("s_price") > 0, F.when((ratio > 0.8) & (ratio < 1.1), 15)
                       .when((ratio < 0.6) | (ratio > 1.4), -20).otherwise(0)).otherwise(0)
    price_pts = F.coalesce(price_pts, F.lit(0))
    both = F.col("n_colour").isNotNull() & F.col("s_colour").isNotNull()
    colour_pts = F.when(both, F.when(F.col("n_colour") == F.col("s_colour"), 10).otherwise(-20)).otherwise(0)
    return price_pts + colour_pts


def _points_without_title() -> Column:
    return _km_points()[0] + _price_colour_points()


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Points of each pair under the repost rules, with the title similarity."""
    km_pts, exact = _km_points()
    sim = F.col("similarity")
    sim_pts = F.when(sim > 0.8, 20).when((sim < 0.3) & ~exact, -50).otherwise(0)
    return (pairs.withColumn("similarity", title_ratio(F.col("n_title"), F.col("s_title")))
            .withColumn("score", (km_pts + sim_pts + _price_colour_points()).cast("int")))


def repost_matches(candidates: DataFrame, threshold: int = MATCH_THRESHOLD,
                   key: str = "ingest_seq") -> DataFrame:
    """Pairs (new_seq, sold_seq) whose score reaches the threshold.

    Pairs below 40 points before the title is compared cannot reach 60
    (the title adds at most 20), so similarity is computed only for the rest.
    """
    return _matches(candidate_pairs(candidates, key), threshold)


def _matches(pairs: DataFrame, threshold: int) -> DataFrame:
    scored = score_pairs(pairs.where(_points_without_title() >= threshold - 20))
    return scored.where(F.col("score") >= threshold).select(
        F.col("n_seq").alias("new_seq"), F.col("s_seq").alias("sold_seq"),
        "score", "similarity")


def title_similarity(candidates: DataFrame, key: str = "ingest_seq") -> DataFrame:
    """Similarity of every blocked candidate pair."""
    return score_pairs(candidate_pairs(candidates, key)).select(
        F.col("n_seq").alias("new_seq"), F.col("s_seq").alias("sold_seq"), "similarity")


def mark_reposts(master: DataFrame, matches: DataFrame, key: str = "ingest_seq") -> DataFrame:
    """Apply matches to statuses: the new ad becomes a repost, the old one reshelved.

    A new ad takes the first sold ad in file order (smallest key) among its
    matches; one sold ad may serve several new ads.
    """
    folder = run_folder(master.sparkSession, "reposts")
    chosen = materialize(matches.groupBy("new_seq").agg(F.min("sold_seq").alias("matched_seq")), folder)
    none = F.lit(None).cast(chosen.schema["matched_seq"].dataType)
    reshelved = chosen.select(F.col("matched_seq").alias(key), none.alias("matched_seq"))
    changed = (chosen.withColumnRenamed("new_seq", key).unionByName(reshelved)
               .groupBy(key).agg(F.max("matched_seq").alias("matched_seq"), F.lit(True).alias("_reshelved")))
    # Few ads change; sent to every task, they leave the wide rows of the master where they are.
    out = master.join(broadcast_if_small(changed), key, "left")
    status = (F.when(F.col("matched_seq").isNotNull(), F.lit("Active_Repost"))
              .when(F.col("_reshelved"), F.lit("Reshelved")).otherwise(F.col("status")))
    return out.withColumn("status", status).drop("_reshelved")


def relisted_cars(master: DataFrame, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """Cars that were advertised more than once, with their time on sale and first and last asking price.

    An ad continues an older one that vanished on its first day or the day
    before and that the repost rules take for the same car; of several it
    continues the first in the file. An ad's chain is followed to its start by
    doubling, so even the longest takes few steps. The first line of a link
    counts; lines without a link are ads of their own.
    """
    link = strip(F.col("link"))
    own = F.concat(F.lit(" "), F.col("ingest_seq").cast("string"))
    columns = ["ingest_seq", "listing_title", "kilometres", "price_cad", "colour", "scrape_dt", "sold_dt"]
    folder = run_folder(master.sparkSession, "relisted")
    dated = master.withColumn("scrape_dt", _as_date(master, "scrape_date")).withColumn("sold_dt", _as_date(master, "sold_date"))
    ads = materialize(dated.groupBy(F.coalesce(F.when(link != "", link), own).alias("_ad"))
                      .agg(F.min_by(F.struct(*columns), "ingest_seq").alias("ad")).select("ad.*"), f"{folder}/ads")

    pairs = candidate_pairs(ads.withColumn("role", F.explode(F.array(F.lit("new"), F.lit("sold")))))
    later = pairs.where(F.col("n_scrape") > F.col("s_scrape"))
    chains = materialize(_matches(later, threshold).groupBy("new_seq").agg(F.min("sold_seq").alias("first_seq"))
                         .withColumn("moved", F.lit(True)), f"{folder}/chains-0")
    step = 0
    while chains.where("moved").limit(1).count():
        step += 1
        before = chains.select(F.col("new_seq").alias("first_seq"), F.col("first_seq").alias("_before"))
        chains = materialize(chains.join(before, "first_seq", "left").select(
            "new_seq", F.coalesce("_before", "first_seq").alias("first_seq"), F.col("_before").isNotNull().alias("moved")),
            f"{folder}/chains-{step}")

    starts = chains.select(F.col("first_seq").alias("ingest_seq"), "first_seq").distinct()
    members = chains.select(F.col("new_seq").alias("ingest_seq"), "first_seq").unionByName(starts)
    price = number_or_null(F.col("price_cad").cast("string")).alias("price")
    cars = (members.join(ads, "ingest_seq").select("first_seq", "ingest_seq", "scrape_dt", "sold_dt", price)
            .groupBy("first_seq").agg(
                F.count("*").alias("ads"), F.max(F.struct("scrape_dt", "ingest_seq", "sold_dt", "price")).alias("last"),
                F.max(F.when(F.col("ingest_seq") == F.col("first_seq"), F.struct("scrape_dt", "price"))).alias("first")))
    return cars.select("first_seq", F.col("last.ingest_seq").alias("last_seq"), "ads",
                       F.datediff("last.sold_dt", "first.scrape_dt").alias("days_for_sale"),
                       F.col("first.price").alias("first_price"), F.col("last.price").alias("last_price"))
