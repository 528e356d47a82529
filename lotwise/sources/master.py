"""Readers and writers of the master listing file.

The master file arrives as text: every field is read as a string, and the
missing-value tokens a CSV reader would turn into NaN become real nulls
here, once, so later steps see one spelling of "missing".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lotwise.functions.text import null_tokens_expr

# Columns that must be present; without them the file is not a master file.
REQUIRED_COLUMNS = ["listing_title", "price_cad", "link", "scrape_date"]
# The eight attributes read from an ad's detail page.
DETAIL_COLUMNS = [
    "condition", "kilometres", "transmission", "drivetrain", "seats",
    "body_style", "colour", "model",
]
MASTER_COLUMNS = [
    "listing_title", "price_cad", "link", "city_name", "scrape_date",
    "status", "sold_date", *DETAIL_COLUMNS,
]
MASTER_SCHEMA = StructType(
    [StructField("ingest_seq", LongType(), False)]
    + [StructField(c, StringType(), True) for c in MASTER_COLUMNS])


def normalise_master(raw: DataFrame) -> DataFrame:
    """Null the missing-value tokens and add absent optional columns.

    An absent status means every row is ``Active``; an absent sold date is
    null; absent detail attributes are ``Pending`` (not fetched yet).
    """
    missing = [c for c in REQUIRED_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"master file lacks required columns: {missing}")
    defaults = {"status": F.lit("Active"), "sold_date": F.lit(None).cast("string"),
                "city_name": F.lit(None).cast("string")}
    for c in DETAIL_COLUMNS:
        defaults[c] = F.lit("Pending")
    cols = [F.col("ingest_seq").cast("bigint").alias("ingest_seq")]
    for c in MASTER_COLUMNS:
        if c in raw.columns:
            cols.append(null_tokens_expr(c).alias(c))
        else:
            cols.append(defaults[c].alias(c))
    return raw.select(*cols)


# Headers of the master CSV file and the column names used throughout.
CSV_HEADERS = {
    "Listing title": "listing_title",
    "Price(CA$)": "price_cad",
    "Link": "link",
    "Location": "city_name",
    "Scrape_Date": "scrape_date",
    "Status": "status",
    "Sold_Date": "sold_date",
    "Condition": "condition",
    "Kilometres": "kilometres",
    "Transmission": "transmission",
    "Drivetrain": "drivetrain",
    "Seats": "seats",
    "Body Style": "body_style",
    "Colour": "colour",
    "Model": "model",
}


def rename_columns(raw: DataFrame, headers: dict[str, str] = CSV_HEADERS) -> DataFrame:
    """Rename the master file's CSV headers to the snake_case names; others are kept."""
    return raw.withColumnsRenamed({k: v for k, v in headers.items() if k in raw.columns})


def scan_latest_snapshot(spark: SparkSession, folder: str, master_name: str | None = None,
                         glob: str = "*.csv", encoding: str = "UTF-8") -> DataFrame:
    """Read the named master file if present, otherwise the most recently modified match.

    Only file paths and modification times are listed (``binaryFile`` with
    the content column pruned). CSV rows carry no row index, so ``ingest_seq``
    numbers rows in read order: a monotonically increasing id (partition
    index in its high bits, ordered like the file splits) is turned into
    1, 2, ... by per-partition counts and offsets.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
               .select("path", "modificationTime"))
    chosen = None
    if master_name is not None:
        named = listing.where(F.col("path").endswith("/" + master_name)).select("path").first()
        chosen = named[0] if named is not None else None
    if chosen is None:
        latest = listing.agg(F.max_by("path", "modificationTime")).first()
        chosen = latest[0] if latest is not None else None
    if chosen is None:
        raise FileNotFoundError(f"no file matching {glob} in {folder}")
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .option("encoding", encoding).csv(chosen))
    from lotwise.functions.ordering import dense_sequence
    raw = rename_columns(raw).withColumn("_mid", F.monotonically_increasing_id())
    numbered = dense_sequence(raw, "_mid", "ingest_seq", start=1, bucket_width=1 << 33)
    return numbered.select("ingest_seq", *[c for c in raw.columns if c != "_mid"])


def read_raw_master(spark: SparkSession, path: str) -> DataFrame:
    """Read the master listing table stored as Parquet, all fields as text."""
    return normalise_master(spark.read.parquet(path))


def scan_listings_csv(spark: SparkSession, path: str, columns: list[str],
                      encoding: str = "UTF-8", typed: dict[str, str] | None = None) -> DataFrame:
    """Read a headed listing CSV folder with a declared schema.

    All columns are text unless ``typed`` names a Spark SQL type for them.
    Quotes are doubled inside quoted fields, and fields may span lines.
    """
    typed = typed or {}
    schema = StructType([
        StructField(c, StringType(), True) if c not in typed else
        StructField(c, _parse_type(typed[c]), True) for c in columns])
    return (spark.read.schema(schema)
            .option("header", True).option("escape", '"').option("multiLine", True)
            .option("encoding", encoding).option("mode", "FAILFAST")
            .csv(path))


def write_listings_csv(df: DataFrame, path: str) -> None:
    """Overwrite a headed, UTF-8, double-quote-escaped CSV folder; padded fields keep their padding."""
    (df.write.mode("overwrite")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("header", True).option("escape", '"').option("quoteAll", False)
     .option("encoding", "UTF-8").option("emptyValue", '""')
     .csv(path))


def _parse_type(name: str):
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(name)
