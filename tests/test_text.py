from pyspark.sql import functions as F

from lotwise.functions.text import digits_only_long, strict_int_or_zero
from lotwise.operators import cleaning, reposts
from lotwise.sources.master import normalise_master


def test_kilometre_parsers(spark):
    rows = [("65,000 km",), ("65000.0",), ("Pending",), ("65,000",), (None,), (" -12 ",), ("1_000",)]
    df = spark.createDataFrame(rows, "k string")
    got = df.select(digits_only_long(F.col("k")).alias("m"), strict_int_or_zero(F.col("k")).alias("l")).collect()
    assert [(r.m, r.l) for r in got] == [(65000, 0), (650000, 0), (None, 0), (65000, 65000), (None, 0),
                                         (12, -12), (1000, 0)]


def test_title_year_brand_examples(spark):
    df = spark.createDataFrame([("2014 Ram by Dodge",), ("Toyota, solid frame",), (None,),
                                ("1999 LAND ROVER",), ("no brand 20155",)], "t string")
    got = df.select(reposts.title_year(F.col("t")), reposts.title_brand(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [("2014", "dodge"), ("0000", "ram"), ("0000", "unknown"),
                                       ("1999", "land rover"), ("0000", "unknown")]


def test_split_model_examples(spark):
    df = spark.createDataFrame([(1, "2019 Toyota RAV4, XLE, AWD"), (2, "Unknown"), (3, "2020 Ford F-150"),
                                (4, "2021  Kia Soul ,  lx  ")], "ingest_seq long, model string")
    got = {r.ingest_seq: (r.year, r.base_model, r.trim) for r in cleaning.split_model(df).collect()}
    assert got == {1: (2019, "TOYOTA RAV4", "XLE, AWD"), 2: (None, None, "UNKNOWN"),
                   3: (2020, "FORD F-150", "UNKNOWN"), 4: (2021, "KIA SOUL", "LX")}


def test_missing_tokens_and_defaults(spark):
    df = spark.createDataFrame([(1, "N/A", "0", "x", "2024-01-01", "Pending"),
                                (2, "", "nan", None, " N/A", "Unknown")],
                               "ingest_seq long, listing_title string, price_cad string, link string, "
                               "scrape_date string, model string")
    out = normalise_master(df).orderBy("ingest_seq").collect()
    assert out[0].listing_title is None and out[0].price_cad == "0" and out[0].model == "Pending"
    assert out[1].listing_title is None and out[1].price_cad is None and out[1].scrape_date == " N/A"
    assert out[0].status == "Active" and out[0].sold_date is None and out[0].colour == "Pending"


def test_missing_required_column_fails(spark):
    import pytest
    df = spark.createDataFrame([(1, "t")], "ingest_seq long, listing_title string")
    with pytest.raises(ValueError):
        normalise_master(df)


def test_transform_body_style_and_hash(spark):
    rows = [(1, "SUV, Crossover, 4 doors", "https://a/1"), (2, "Coupe (2 door)", None),
            (3, None, "x"), (4, "Sedan, other doors", "y")]
    df = spark.createDataFrame(rows, "ingest_seq long, body_style string, link string")
    for c in cleaning.CLEAN_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("int" if c == "year" else "string"))
    out = {r.ingest_seq: r for r in cleaning.transform_listings(df).collect()}
    assert out[1].body_style == "SUV, CROSSOVER"
    assert out[2].body_style == "COUPE (2 DOOR)"
    assert out[3].body_style == "UNKNOWN"
    assert out[4].body_style == "SEDAN"
    import hashlib
    assert out[2].link_url_hash == hashlib.sha256(b"nan").hexdigest()
    assert out[1].link_url_hash == hashlib.sha256(b"https://a/1").hexdigest()
    assert out[1].year == 0 and out[1].status == "UNKNOWN"


def test_scan_latest_snapshot_and_csv_round_trip(spark, tmp_path):
    import os
    import time
    from lotwise.sources.master import scan_latest_snapshot, scan_listings_csv, write_listings_csv
    old = tmp_path / "old.csv"
    old.write_text("Listing title,Price(CA$),Link,Scrape_Date\nA,1.0,l1,2024-01-01\n", encoding="utf-8")
    time.sleep(1.1)
    new = tmp_path / "new.csv"
    # Made-up rows: quotes, commas, a line break and accents inside fields.
    new.write_text('Listing title,Price(CA$),Link,Scrape_Date\n"Truck, ""big""",2.0,l2,2024-01-02\n'
                   '"two\nlines é",3.0,l3,\n', encoding="utf-8")
    os.utime(old, (time.time() - 100, time.time() - 100))
    got = scan_latest_snapshot(spark, str(tmp_path)).orderBy("ingest_seq").collect()
    assert [(r.ingest_seq, r.listing_title, r.link) for r in got] == [(1, 'Truck, "big"', "l2"), (2, "two\nlines é", "l3")]
    named = scan_latest_snapshot(spark, str(tmp_path), master_name="old.csv").collect()
    assert [r.link for r in named] == ["l1"]
    df = spark.createDataFrame([(1, 'a, "b"', None), (2, "x\ny", "é")], "ingest_seq long, t string, u string")
    out = str(tmp_path / "csv")
    write_listings_csv(df.select(F.col("ingest_seq").cast("string"), "t", "u"), out)
    back = scan_listings_csv(spark, out, ["ingest_seq", "t", "u"]).orderBy("ingest_seq").collect()
    assert [tuple(r) for r in back] == [("1", 'a, "b"', None), ("2", "x\ny", "é")]
