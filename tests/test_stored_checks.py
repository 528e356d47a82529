"""Jobs on the stored tables against plain-Python recomputations."""

import json

from lotwise.plans import analytics, enrichment, master_file
from lotwise.operators.enrichment import CITY_ALIASES


def _pick(body):
    try:
        res = json.loads(body).get("results") or []
    except ValueError:
        return None
    for test in (lambda x: x.get("admin1") == "Alberta", lambda x: x.get("country") == "Canada", lambda x: True):
        for x in res:
            if test(x):
                return x
    return None


def test_distances_match_python(spark, sf001):
    geo = {r.query.strip().lower(): _pick(r.body)
           for r in spark.read.parquet(f"{sf001}/geocode_responses.parquet").collect()}
    routes = {}
    for r in sorted(spark.read.parquet(f"{sf001}/route_responses.parquet").collect(), key=lambda r: r.fetched_at):
        if r.provider != "ors":
            continue
        try:
            km = json.loads(r.body)["routes"][0]["summary"]["distance"] / 1000
        except (ValueError, KeyError, IndexError, TypeError):
            km = None
        routes[(r.hub.strip().lower(), r.place.strip().lower())] = km
    got = {r.city_name: (r.distance_from_edmonton_km, r.distance_from_calgary_km)
           for r in analytics.enrich_distances(spark, sf001).collect()}
    for city, (edm, cal) in got.items():
        query = CITY_ALIASES.get(city.strip().upper(), city.strip())
        place = geo.get(query.strip().lower())
        dist = []
        for hub in ("edmonton", "calgary"):
            h = geo.get(hub)
            if place is None:
                dist.append(None)
            elif h is not None and (place["longitude"], place["latitude"]) == (h["longitude"], h["latitude"]):
                dist.append(0.0)
            else:
                dist.append(routes.get((hub, query.strip().lower())))
        if None in dist:
            dist = [None, None]
        if None in dist:
            assert (edm, cal) == (None, None), city
        else:
            # Spark rounds the decimal value half up; Python rounds the binary value, so ties may differ by 0.01.
            assert abs(edm - dist[0]) <= 0.0100001 and abs(cal - dist[1]) <= 0.0100001, city


def test_dimension_ids_follow_first_appearance(spark, sf001):
    valid = master_file.validate_listings(spark, sf001).orderBy("ingest_seq").collect()
    expected = {}
    for dim, c in [("model", "base_model"), ("location", "city_name"), ("year", "year"), ("colour", "colour")]:
        ids = {}
        for r in valid:
            ids.setdefault(str(r[c]), len(ids) + 1)
        expected[dim] = ids
    dims = analytics.load_dimensions(spark, sf001).collect()
    for dim, ids in expected.items():
        assert {r.label: r.id for r in dims if r.dimension == dim} == ids


def test_weather_parse_matches_python(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/weather_responses.parquet").collect()
    expected = []
    for r in rows:
        try:
            daily = json.loads(r.body).get("daily")
        except ValueError:
            continue
        if not daily or not daily.get("temperature_2m_mean") or daily["temperature_2m_mean"][0] is None:
            continue
        codes = daily.get("weathercode") or [None]
        expected.append((r.city_name, r.weather_date, r.fetched_at, round(daily["temperature_2m_mean"][0], 2), codes[0]))
    got = [(r.city_name, r.weather_date, r.fetched_at, float(r.temperature_c), r.weather_code)
           for r in enrichment.parse_weather_responses(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_profiles_match_python(spark, sf001):
    import collections

    import numpy as np
    train = analytics.price_training_set(spark, sf001).collect()
    labelled = analytics.fast_sale_label(spark, sf001).collect()
    desc = {r.target: r for r in analytics.describe_target(spark, sf001).collect()}
    for name, vals in [("price", [r.price for r in train]), ("days_to_sell", [r.days_to_sell for r in labelled])]:
        d = desc[name]
        assert d["count"] == len(vals)
        for q, p in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75)]:
            assert abs(d[q] - float(np.quantile(vals, p))) < 1e-6, (name, q)
        assert abs(d["std"] - float(np.std(vals, ddof=1))) < 1e-6
    sweep = {r.threshold_days: (r.fast_rows, r.slow_rows) for r in analytics.threshold_sweep(spark, sf001).collect()}
    for t in (5, 7, 10, 14):
        fast = sum(1 for r in labelled if r.days_to_sell <= t)
        assert sweep[t] == (fast, len(labelled) - fast)
    feats = analytics.listing_features(spark, sf001).collect()
    top = {(r.column_name, r.rank): (r.value, r.rows) for r in analytics.top_values(spark, sf001).collect()}
    counts = collections.Counter(r.city_name for r in feats if r.city_name is not None)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    assert [top[("city_name", i + 1)] for i in range(len(ranked))] == ranked
    sales = [r.days_to_sell for r in analytics.days_to_sell(spark, sf001).collect() if r.days_to_sell is not None]
    ecdf = {r.days_to_sell: r.rows_at_or_below for r in analytics.days_to_sell_ecdf(spark, sf001).collect()}
    assert ecdf == {v: sum(1 for x in sales if x <= v) for v in set(sales)}


def test_stand_in_metrics_match_python(spark, sf001):
    import collections
    rows = analytics.fast_sale_label(spark, sf001).collect()
    by_model = collections.defaultdict(list)
    for r in rows:
        by_model[r.base_model].append(r.fast_sale)
    share = {m: sum(v) / len(v) for m, v in by_model.items()}
    scored = [(r.fast_sale, share[r.base_model]) for r in rows]
    pos = sorted(p for y, p in scored if y == 1)
    neg = sorted(p for y, p in scored if y == 0)
    import bisect
    u = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p)) for p in pos)
    auc = analytics.roc_auc(spark, sf001).first()
    assert (auc.positives, auc.negatives) == (len(pos), len(neg))
    assert abs(auc.auc - u / (len(pos) * len(neg))) < 1e-9
    tp = sum(1 for y, p in scored if y == 1 and p > 0.5)
    fp = sum(1 for y, p in scored if y == 0 and p > 0.5)
    m = analytics.classification_metrics(spark, sf001).first()
    assert abs(m.precision - tp / (tp + fp)) < 1e-12 and abs(m.recall - tp / len(pos)) < 1e-12


def test_quote_errors_match_python(spark, sf001):
    from lotwise.plans import modelling
    geo = {r.query.strip().lower(): _pick(r.body)
           for r in spark.read.parquet(f"{sf001}/geocode_responses.parquet").collect()}
    routes = {}
    for r in sorted(spark.read.parquet(f"{sf001}/route_responses.parquet").collect(), key=lambda r: r.fetched_at):
        if r.provider == "ors":
            try:
                routes[(r.hub.strip().lower(), r.place.strip().lower())] = \
                    json.loads(r.body)["routes"][0]["summary"]["distance"]
            except (ValueError, KeyError, IndexError, TypeError):
                routes[(r.hub.strip().lower(), r.place.strip().lower())] = None
    expected = {}
    for q in spark.read.parquet(f"{sf001}/quote_requests.parquet").collect():
        if q.city_name is None:
            expected[q.request_id] = "city required"
            continue
        query = CITY_ALIASES.get(q.city_name.strip().upper(), q.city_name.strip()).strip().lower()
        if geo.get(query) is None:
            expected[q.request_id] = "city not found"
        elif routes.get(("edmonton", query)) is None or routes.get(("calgary", query)) is None:
            expected[q.request_id] = "distance unavailable"
        else:
            expected[q.request_id] = None
    quotes = modelling.quote_prices(spark, sf001).collect()
    assert {r.request_id: r.error for r in quotes} == expected
    assert all((r.error is None) == (r.predicted_price is not None) for r in quotes)
