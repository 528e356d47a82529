"""Jobs over the master listing file: repost marking, cleaning and typing.

Each job takes the Spark session and the folder that holds the input
tables (``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that
the warehouse load hands on (the marked master, the cleaned file, the
rejects) also write their result below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import cleaning, quality, reposts
from lotwise.operators.enrichment import alias_city as alias_city_column
from lotwise.session import materialize, read_table, run_folder
from lotwise.sources import master as master_io


def raw_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master file with missing-value tokens as nulls and defaults for absent columns."""
    return master_io.normalise_master(read_table(spark, data_dir, "listing_master"))


def read_raw_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_master(spark, data_dir)


def title_year_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title year and brand of every listing, as repost matching reads them."""
    m = raw_master(spark, data_dir)
    return m.select("ingest_seq", reposts.title_year(F.col("listing_title")).alias("title_year"),
                    reposts.title_brand(F.col("listing_title")).alias("brand"))


def repost_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-today listings and the listings sold within a day that they may repeat."""
    c = reposts.repost_candidates(raw_master(spark, data_dir))
    return c.select("ingest_seq", "role", F.col("scrape_dt").alias("scrape_date"),
                    F.col("sold_dt").alias("sold_date"))


def title_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title similarity of every candidate pair that can still reach the match score."""
    return reposts.title_similarity(reposts.repost_candidates(raw_master(spark, data_dir)))


def repost_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate pairs scoring 60 points or more under the repost rules."""
    return reposts.repost_matches(reposts.repost_candidates(raw_master(spark, data_dir)))


def relisted_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars with two or more ads: how long each was for sale and how its asking price changed."""
    return reposts.relisted_cars(raw_master(spark, data_dir))


def marked_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_reposts(raw_master(spark, data_dir))


def with_reposts(master: DataFrame) -> DataFrame:
    """A master file with the statuses of reposted and reshelved ads."""
    # Matching reads the candidates four times; they are a small part of the file.
    candidates = materialize(reposts.repost_candidates(master), run_folder(master.sparkSession, "repost_candidates"))
    return reposts.mark_reposts(master, reposts.repost_matches(candidates))


def typed_listings(master: DataFrame) -> DataFrame:
    """Any table laid out as the master file, taken through repost marking, cleaning and typing."""
    marked = materialize(with_reposts(master_io.normalise_master(master)), run_folder(master.sparkSession, "marked_master"))
    return cleaning.transform_listings(cleaning.clean_listings(marked))


def mark_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master with reposts marked, written for the cleaning stage.

    The changed columns (status, sold date, the matched row) lead, then the
    rest of the row.
    """
    marked = marked_master(spark, data_dir)
    lead = ["ingest_seq", "status", "sold_date", "matched_seq"]
    ordered = marked.select(*lead, *[c for c in marked.columns if c not in lead])
    return materialize(ordered, run_folder(spark, "marked_master"))


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = cleaning.fill_unknown(marked_master(spark, data_dir))
    return filled.select("ingest_seq", *cleaning.FILL_COLUMNS)


def split_model(spark: SparkSession, data_dir: str) -> DataFrame:
    split = cleaning.split_model(cleaning.fill_unknown(marked_master(spark, data_dir)))
    return split.select("ingest_seq", "year", "base_model", "trim")


def bin_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    split = cleaning.split_model(cleaning.fill_unknown(marked_master(spark, data_dir)))
    return cleaning.bin_rare_categories(split).select("ingest_seq", "base_model", "trim", "city_name")


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings, read from the written repost-marked master.

    Writing the marked master once keeps the repost matching (the Python
    step) from running again for each rare-value count of the cleaning.
    """
    return cleaning.clean_listings(mark_reposts(spark, data_dir))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned listing file the warehouse load reads, written as a table."""
    return materialize(cleaned(spark, data_dir), run_folder(spark, "clean_listings"))


def parse_kilometres(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_kilometres(raw_master(spark, data_dir))


def transformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.transform_listings(cleaned(spark, data_dir))


def transform_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return transformed(spark, data_dir)


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_listings(transformed(spark, data_dir))


def reject_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows with their first failing rule, appended to a rejects table."""
    rejects = quality.reject_listings(transformed(spark, data_dir))
    folder = run_folder(spark, "rejected_rows")
    rejects.write.mode("append").partitionBy("batch_date").parquet(folder)
    return spark.read.parquet(folder).select(*rejects.columns)


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rule_failure_counts(transformed(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_constraints(quality.validate_listings(transformed(spark, data_dir)))


def alias_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocodable place name of every distinct location label of the typed listings."""
    names = transformed(spark, data_dir).select("city_name").distinct()
    return names.select("city_name", alias_city_column(F.col("city_name")).alias("query"))


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    from lotwise.operators.profiling import category_cardinality as cardinality
    return cardinality(cleaned(spark, data_dir), cleaning.PROFILE_COLUMNS)


def export_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned listings as a headed CSV folder and read it back."""
    clean = cleaned(spark, data_dir)
    folder = run_folder(spark, "listings_csv")
    text_cols = [c for c in clean.columns]
    master_io.write_listings_csv(clean.select(*[F.col(c).cast("string") for c in text_cols]), folder)
    back = master_io.scan_listings_csv(spark, folder, text_cols)
    typed = {c: t for c, t in clean.dtypes}
    return back.select(*[F.col(c).cast(typed[c]).alias(c) if typed[c] != "string" else F.col(c)
                         for c in text_cols])
