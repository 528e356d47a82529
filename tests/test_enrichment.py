"""Stored service answers: geocoding picks, routes, weather, and the detail refresh."""

import datetime as dt

from pyspark.sql import functions as F
from lotwise.operators import enrichment as enr

# Response bodies below are made up for the tests.
GEO = [
    ("Athabasca", '{"results": [{"name": "A", "admin1": "Ohio", "country": "United States", "longitude": 1.0, '
                  '"latitude": 2.0}, {"name": "B", "admin1": "Ontario", "country": "Canada", "longitude": 3.0, '
                  '"latitude": 4.0}, {"name": "C", "admin1": "Alberta", "country": "Canada", "longitude": 5.0, '
                  '"latitude": 6.0}]}'),
    ("Xq", "{}"),
    ("Bad", "not json"),
    ("Empty", '{"results": []}'),
    ("Far", '{"results": [{"name": "F", "admin1": "Texas", "country": "United States", "longitude": 7.0, '
            '"latitude": 8.0}]}'),
    ("Edmonton", '{"results": [{"name": "Edmonton", "admin1": "Alberta", "country": "Canada", '
                 '"longitude": -113.5, "latitude": 53.5}]}'),
    ("Calgary", '{"results": [{"name": "Calgary", "admin1": "Alberta", "country": "Canada", '
                '"longitude": -114.1, "latitude": 51.0}]}'),
]


def test_pick_geocode(spark):
    df = spark.createDataFrame([(q, dt.datetime(2024, 1, 1), b) for q, b in GEO],
                               "query string, fetched_at timestamp_ntz, body string")
    got = {r.query: r.name for r in enr.pick_geocode(df).collect()}
    assert got == {"Athabasca": "C", "Xq": None, "Bad": None, "Empty": None, "Far": "F",
                   "Edmonton": "Edmonton", "Calgary": "Calgary"}
    sugg = [(r.query, r.rank, r.display_name) for r in enr.suggest_cities(df).orderBy("query", "rank").collect()]
    assert sugg == [("Athabasca", 1, "C, Alberta"), ("Calgary", 1, "Calgary, Alberta"),
                    ("Edmonton", 1, "Edmonton, Alberta")]


def test_routes_and_hub_distances(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    routes = spark.createDataFrame([
        ("Edmonton", "athabasca ", "ors", t1, '{"routes": [{"summary": {"distance": 150123.0}}]}'),
        ("Edmonton", "Athabasca", "ors", t0, '{"routes": [{"summary": {"distance": 999000.0}}]}'),
        ("Calgary", "Athabasca", "ors", t0, '{"routes": [{"summary": {"distance": 450000.4}}]}'),
        ("Calgary", "Athabasca", "osrm", t0, '{"code": "NoRoute", "routes": []}'),
        ("Edmonton", "Athabasca", "osrm", t0, '{"code": "Ok", "routes": [{"distance": 149000.0}]}'),
        ("Edmonton", "Edmonton", "ors", t0, '{"routes": [{"summary": {}}]}'),
        ("Calgary", "Edmonton", "ors", t0, '{"error": {"code": 2010}}'),
        ("Calgary", "Far", "ors", t0, "oops"),
    ], "hub string, place string, provider string, fetched_at timestamp_ntz, body string")
    parsed = {(r.hub, r.place, r.provider): r.distance_km for r in enr.parse_route_responses(routes).collect()}
    assert parsed[("Edmonton", "athabasca ", "ors")] == 150.12
    assert parsed[("Calgary", "Athabasca", "osrm")] is None
    assert parsed[("Edmonton", "Athabasca", "osrm")] == 149.0
    assert parsed[("Calgary", "Far", "ors")] is None
    geo = spark.createDataFrame([(q, b) for q, b in GEO], "query string, body string")
    locs = spark.createDataFrame([(1, "ATHABASCA", None, None), (2, "EDMONTON", None, None),
                                  (3, "FAR", None, None)],
                                 "location_id int, city_name string, distance_from_edmonton_km double, "
                                 "distance_from_calgary_km double")
    out = {r.location_id: (r.distance_from_edmonton_km, r.distance_from_calgary_km)
           for r in enr.enrich_distances(locs, geo, routes).collect()}
    # Edmonton is 0 km from itself (same coordinates) but has no Calgary distance: both stay null.
    assert out == {1: (150.12, 450.0), 2: (None, None), 3: (None, None)}


def test_weather_parse_and_aliases(spark):
    w = spark.createDataFrame([
        ("Calgary", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2), '{"daily": {"temperature_2m_mean": [-8.456], "weathercode": [75]}}'),
        ("Calgary", dt.date(2024, 1, 2), dt.datetime(2024, 1, 3), '{"daily": {"temperature_2m_mean": [null], "weathercode": [3]}}'),
        ("Calgary", dt.date(2024, 1, 3), dt.datetime(2024, 1, 4), '{"error": true, "reason": "x"}'),
        ("Calgary", dt.date(2024, 1, 4), dt.datetime(2024, 1, 5), '{"daily": {"temperature_2m_mean": [1.0]}}'),
    ], "city_name string, weather_date date, fetched_at timestamp_ntz, body string")
    got = [(r.weather_date.day, float(r.temperature_c), r.weather_code)
           for r in enr.parse_weather_responses(w).orderBy("weather_date").collect()]
    assert got == [(1, -8.46, 75), (4, 1.0, None)]
    names = spark.createDataFrame([("ROCKY VIEW COUNTY",), ("NE Calgary",), ("West Edmonton",), (" Leduc ",),
                                   ("OTHER",)], "c string")
    q = [r[0] for r in names.select(enr.alias_city_weather(F.col("c"))).collect()]
    assert q == ["Balzac", "Calgary", "Edmonton", " Leduc ", "Red Deer"]
    a = [r[0] for r in names.select(enr.alias_city(F.col("c"))).collect()]
    assert a == ["Airdrie", "NE Calgary", "Edmonton", "Leduc", "Red Deer"]
    codes = spark.createDataFrame([(0,), (99,), (4,), (None,)], "c int")
    assert [r[0] for r in codes.select(enr.decode_weather_code(F.col("c"))).collect()] == \
        ["Clear sky", "Thunderstorm with heavy hail", "Other", "Other"]


def test_weather_worklist_leaves_out_stored_days(spark):
    from datetime import date
    first, second = date(2024, 1, 5), date(2024, 1, 6)
    pairs = spark.createDataFrame([(1, first), (1, second), (2, first), (3, first)], "location_id int, weather_date date")
    places = spark.createDataFrame([(1, "CALGARY"), (2, "EDMONTON"), (3, "RED DEER")], "location_id int, city_name string")
    stored = spark.createDataFrame([(" Calgary\t", first, None), ("EDMONTON", second, 1.0), ("RED DEER", first, 2.0),
                                    ("RED DEER", first, 2.0), (None, first, 0.0), ("EDMONTON", None, 0.0)],
                                   "city_name string, weather_date date, temperature_c double")
    from lotwise.operators.enrichment import weather_to_look_up
    found = weather_to_look_up(pairs, places, stored).collect()
    assert sorted(tuple(r)[:3] for r in found) == [(1, second, "CALGARY"), (2, first, "EDMONTON")]
    assert weather_to_look_up(pairs, places, stored.limit(0)).count() == 4
