"""Daily inventory and distance gaps on small made-up tables."""

import datetime as dt
import random
from decimal import Decimal
from statistics import median

import pytest

from lotwise.operators import enrichment, market


def test_daily_inventory_equals_a_day_by_day_count(spark):
    rnd = random.Random(5)
    days = [dt.date(2024, 1, d) for d in (1, 2, 4, 5, 7)]
    rows = []
    for i in range(300):
        first = rnd.randrange(len(days))
        sold = rnd.choice([None, *days[first + 1:]])
        rows.append((f"l{i}", rnd.choice(["Calgary", "calgary", None]), float(rnd.choice([900, 1000, 1500, 7000])),
                     days[first], sold))
    master = spark.createDataFrame(rows, "link string, city_name string, price_cad double, scrape_date date, sold_date date")
    expected = {}
    for day in days:
        for city in ("Calgary", "calgary", None):
            own = [r for r in rows if r[1] == city]
            active = [r[2] for r in own if r[3] <= day and (r[4] is None or r[4] > day)]
            counts = (sum(r[3] == day for r in own), sum(r[4] == day for r in own), len(active))
            if any(counts):
                expected[day, city] = (*counts, median(active) if active else None)
    got = {(r[0], r[1]): tuple(r[2:]) for r in market.daily_inventory(master, days).collect()}
    assert got == expected
    assert market.daily_inventory(master, []).count() == 0


def test_distance_gaps_name_the_failed_step(spark):
    locations = spark.createDataFrame(
        [(1, "CALGARY", 290.0, 0.0), (2, "NOWHERE", None, None), (3, "RED DEER", 150.0, None)],
        "location_id int, city_name string, distance_from_edmonton_km double, distance_from_calgary_km double")
    body = '{"results":[{"name":"Red Deer","admin1":"Alberta","country":"Canada","longitude":-113.8,"latitude":52.3}]}'
    geocodes = spark.createDataFrame([(" red deer", body), ("Nowhere", "{}")], "query string, body string")
    got = sorted(map(tuple, enrichment.distance_gaps(locations, geocodes).collect()))
    assert got == [(2, "NOWHERE", "NOWHERE", "could not geocode"), (3, "RED DEER", "RED DEER", "routing failed")]


LISTING = "ingest_seq long, link_url_hash string, status string, base_model string, city_name string, scrape_date date, sold_date date"


def _made_up_ads(n=500, seed=7):
    rnd = random.Random(seed)
    day = lambda last: dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(last))
    return [(i, f"h{rnd.randrange(n * 3 // 4)}", rnd.choice(["SOLD", "SOLD", "RESHELVED", "ACTIVE", "ACTIVE_REPOST", "GONE"]),
             rnd.choice(["FORD F-150", "FORD F-150", "BMW X5", "RARE"]), rnd.choice(["WEST CALGARY", "CALGARY", "RED DEER", "MOON", None]),
             rnd.choice([None] + [day(20)] * 12), rnd.choice([None] + [day(30)] * 8)) for i in range(n)]


def _spans(rows):
    """Model, city, status, first and last day of every ad, from its last row."""
    latest, today = {}, max(r[5] for r in rows if r[5])
    for r in rows:
        latest[r[1]] = r
    for _, _, status, model, city, first, sold in latest.values():
        last = sold if status in ("SOLD", "RESHELVED") else today if status.startswith("ACTIVE") else None
        if first and last:
            yield model, city, status, first, last


def test_time_to_sell_curve_equals_counting_by_hand(spark):
    rows = _made_up_ads()
    start = min(r[5] for r in rows if r[5])
    ads = [(m, (b - a).days, s == "SOLD") for m, _, s, a, b in _spans(rows) if a != start and b > a]
    expected = {}
    for model in {a[0] for a in ads}:
        share = 1.0
        for days in sorted({d for m, d, sold in ads if m == model and sold}):
            at_risk = sum(m == model and d >= days for m, d, _ in ads)
            sold = sum(m == model and d == days and s for m, d, s in ads)
            share *= 1 - sold / at_risk
            expected[model, days] = (at_risk, sold, pytest.approx(share, abs=1e-12))
    got = market.time_to_sell_curve(spark.createDataFrame(rows, LISTING)).collect()
    assert len(got) == len(expected) > 30 and {(r[0], r[1]): tuple(r[2:]) for r in got} == expected
    assert market.time_to_sell_curve(spark.createDataFrame([], LISTING)).count() == 0


def test_weather_sale_rates_equal_going_through_every_day(spark):
    rows, rnd = _made_up_ads(), random.Random(8)
    weather = {(city, dt.date(2024, 1, 1) + dt.timedelta(days=d)): (Decimal(rnd.randrange(-3000, 900)) / 100, rnd.choice([0, 3, 71, None, 42]))
               for city in ("Calgary", "RED DEER") for d in range(35) if rnd.random() < .8}
    stored = [(c, d, dt.datetime(2024, 3, 1), *w) for (c, d), w in weather.items()]
    stored += [("Calgary", d, dt.datetime(2024, 2, 1), Decimal(1), 1) for c, d in weather if c == "Calgary"]  # fetched earlier
    expected = {}
    for _, city, status, first, last in _spans(rows):
        place = "Calgary" if city and "CALGARY" in city else city
        for n in range((last - first).days + 1):
            day = first + dt.timedelta(days=n)
            if (place, day) in weather:
                warmth, code = weather[place, day]
                total = expected.setdefault(code, [0, 0, 0])
                for i, more in enumerate((1, status == "SOLD" and day == last, float(warmth))):
                    total[i] += more
    observations = spark.createDataFrame(stored, "city_name string, weather_date date, fetched_at timestamp_ntz, temperature_c decimal(5,2), weather_code int")
    got = market.weather_sale_rates(spark.createDataFrame(rows, LISTING), observations).collect()
    assert {r.weather_code: (r.ad_days, r.sales, r.sale_rate, r.mean_temperature_c) for r in got} == {
        code: (n, sales, pytest.approx(sales / n), pytest.approx(warmth / n)) for code, (n, sales, warmth) in expected.items()}
    assert {r.weather_code: r.condition_label for r in got} == {0: "Clear sky", 3: "Overcast", 71: "Snow fall: Slight", None: "Other", 42: "Other"}
