import random

from lotwise.operators.comparables import comparable_sales, latest_sales

LISTING = ("ingest_seq long, link_url_hash string, status string, base_model string, year int, kilometres long, "
           "price_cad decimal(15,2), scrape_date date, sold_date date")
REQUEST = "request_id long, base_model string, year int, kilometres long"


def by_hand(requests, listings, k=5):
    """Rank all sold cars of the model for each request."""
    last = {}
    for r in sorted((r for r in listings if r.status == "SOLD"), key=lambda r: r.ingest_seq):
        last[r.link_url_hash] = r
    found = set()
    for q in requests:
        model = (q.base_model or "").strip().upper()
        if not model or model in ("OTHER", "UNKNOWN") or q.year is None or q.kilometres is None:
            continue
        cars = sorted((r for r in last.values() if r.base_model.strip().upper() == model),
                      key=lambda r: (abs(r.year - q.year), abs(r.kilometres - q.kilometres), r.ingest_seq))
        for rank, r in enumerate(cars[:k], 1):
            days = (r.sold_date - r.scrape_date).days if r.sold_date and r.scrape_date else None
            found.add((q.request_id, rank, r.ingest_seq, r.year, r.kilometres, r.price_cad, days))
    return found


def check(requests, listings):
    rows = comparable_sales(requests, latest_sales(listings)).collect()
    expected = by_hand(requests.collect(), listings.collect())
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
    return rows


def test_equals_ranking_all_with_many_ties(spark):
    rng = random.Random(3)
    listings = [(i, f"h{rng.randrange(700)}", rng.choice(["SOLD", "SOLD", "ACTIVE"]), rng.choice(["FORD F-150"] * 5 + ["BMW X5", "OTHER"]),
                 rng.choice([2010, 2011, 2015, 2016]), rng.choice([0, 1000, 1100, 1200, 5000, rng.randrange(9000)]), None, None, None)
                for i in range(900)]
    listings += [(1000, "a", "SOLD", "RARE ONE", 1990, 7, None, None, None), (1001, "b", "SOLD", "RARE ONE", 2020, 9, None, None, None)]
    requests = [(i, rng.choice(["Ford F-150 ", "BMW X5", "OTHER", "NEVER SEEN", "rare one", None]), rng.choice([2009, 2011, 2013, 2030, None]),
                 rng.choice([-5, 0, 1050, 1100, 4000, 10 ** 9, None])) for i in range(300)]
    assert check(spark.createDataFrame(requests, REQUEST), spark.createDataFrame(listings, LISTING))


def test_stored_requests(spark, sf001):
    from lotwise.plans.analytics import comparable_sales as job
    from lotwise.operators import quality
    from lotwise.plans.warehouse_load import warehouse_for
    listings = quality.validate_listings(warehouse_for(spark, sf001).read("staging_listings")).select(*[c.split()[0] for c in LISTING.split(", ")])
    expected = by_hand(spark.read.parquet(f"{sf001}/quote_requests.parquet").collect(), listings.collect())
    rows = job(spark, sf001).collect()
    assert len(rows) == len(expected) > 0 and set(map(tuple, rows)) == expected


def test_nothing_to_compare(spark):
    none = spark.createDataFrame([], LISTING)
    assert comparable_sales(spark.createDataFrame([(1, "BMW X5", 2011, 5)], REQUEST), latest_sales(none)).count() == 0
    assert comparable_sales(spark.createDataFrame([], REQUEST), latest_sales(none)).count() == 0
