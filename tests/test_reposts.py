"""Blocked repost matching against an all-pairs check written in plain Python."""

import random
import re
from difflib import SequenceMatcher

from lotwise.operators import reposts

BRANDS = reposts.REPOST_BRANDS


def _year(t):
    m = re.search(r"\b(19|20)\d{2}\b", t)
    return m.group(0) if m else "0000"


def _brand(t):
    for b in BRANDS:
        if b in t:
            return b
    return "unknown"


def _km(s):
    if s is None:
        return None
    d = re.sub(r"[^0-9]", "", s)
    return int(d) if d else None


def _price(s):
    if s is None:
        return None
    try:
        if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", s):
            return float(s)
    except ValueError:
        pass
    return 0.0


def _colour(s):
    if s is None:
        return None
    c = s.strip().lower()
    return None if c in ("n/a", "pending", "nan") else c


def brute_force(rows, today):
    import datetime as dt
    new = [r for r in rows if r["status"] == "Active" and r["scrape_date"] == today]
    sold = [r for r in rows if r["status"] == "Sold" and r["sold_date"] is not None
            and r["sold_date"] >= today - dt.timedelta(days=1)]
    return all_pairs(new, sold)


def all_pairs(new, sold):
    out = set()
    for n in new:
        for s in sold:
            gap = (n["scrape_date"] - s["sold_date"]).days
            if gap not in (0, 1):
                continue
            nt, st = (n["title"] or "nan").lower(), (s["title"] or "nan").lower()
            if _year(nt) != _year(st):
                continue
            if _brand(nt) != "unknown" and _brand(nt) != _brand(st):
                continue
            score = 0
            k1, k2 = _km(n["km"]), _km(s["km"])
            exact = False
            if k1 is not None and k2 is not None:
                diff = abs(k1 - k2)
                if diff == 0:
                    if k1 % 1000 == 0:
                        score += 30
                    else:
                        score += 60
                        exact = True
                elif diff < 1000:
                    score += 40
                elif diff > 5000:
                    score -= 100
            sim = SequenceMatcher(None, nt, st).ratio()
            if sim > 0.8:
                score += 20
            elif sim < 0.3 and not exact:
                score -= 50
            p1, p2 = _price(n["price"]), _price(s["price"])
            if p1 is not None and p2 is not None and p2 > 0:
                ratio = p1 / p2
                if 0.8 < ratio < 1.1:
                    score += 15
                elif ratio < 0.6 or ratio > 1.4:
                    score -= 20
            c1, c2 = _colour(n["colour"]), _colour(s["colour"])
            if c1 is not None and c2 is not None:
                score += 10 if c1 == c2 else -20
            if score >= 60:
                out.add((n["seq"], s["seq"], score))
    return out


def _rows(seed=7, n=400):
    import datetime as dt
    rnd = random.Random(seed)
    today = dt.date(2024, 3, 31)
    titles = ["2019 Ford F-150 XLT", "2019 ford f150", "2018 Toyota RAV4", "Toyota, solid frame",
              "2019 Chev Silverado", "nice truck 2019", None, "2019 Ram 1500 by Dodge", "x" * 210 + " 2019 ford"]
    kms = ["65,000", "65000", "65,400 km", "64,999", "12345", None, "Pending", "66,001", "70,500", "65000.0"]
    prices = ["24500.0", "25000", "0", None, "abc", "9000", "24000.0"]
    colours = ["White", " white ", "N/A", None, "Black", "pending"]
    rows = []
    for i in range(n):
        role = rnd.random()
        if role < 0.4:
            status, scrape, sold = "Active", today, None
        elif role < 0.8:
            status, scrape, sold = "Sold", today - dt.timedelta(days=rnd.randint(3, 20)), \
                today - dt.timedelta(days=rnd.choice([0, 1, 2]))
        else:
            status, scrape, sold = rnd.choice(["Active", "Sold", "Reshelved"]), \
                today - dt.timedelta(days=rnd.randint(0, 5)), None
        rows.append({"seq": i + 1, "title": rnd.choice(titles), "km": rnd.choice(kms),
                     "price": rnd.choice(prices), "colour": rnd.choice(colours), "status": status,
                     "scrape_date": scrape, "sold_date": sold})
    return rows, today


def test_blocked_matches_equal_all_pairs(spark):
    rows, today = _rows()
    df = spark.createDataFrame(
        [(r["seq"], r["title"], r["price"], r["km"], r["colour"], r["status"], str(r["scrape_date"]),
          str(r["sold_date"]) if r["sold_date"] else None) for r in rows],
        "ingest_seq long, listing_title string, price_cad string, kilometres string, colour string, "
        "status string, scrape_date string, sold_date string")
    got = {(r.new_seq, r.sold_seq, r.score)
           for r in reposts.repost_matches(reposts.repost_candidates(df)).collect()}
    expected = brute_force(rows, today)
    assert expected, "the generated rows should contain matches"
    assert got == expected


def test_mark_reposts_takes_first_sold_row(spark):
    master = spark.createDataFrame([(1, "Sold", "2024-01-01"), (2, "Sold", "2024-01-01"), (3, "Active", None),
                                    (4, "Active", None)], "ingest_seq long, status string, sold_date string")
    matches = spark.createDataFrame([(3, 2, 80, 1.0), (3, 1, 60, 0.5), (4, 2, 90, 1.0)],
                                    "new_seq long, sold_seq long, score int, similarity double")
    out = {r.ingest_seq: (r.status, r.matched_seq) for r in reposts.mark_reposts(master, matches).collect()}
    assert out == {1: ("Reshelved", None), 2: ("Reshelved", None), 3: ("Active_Repost", 1),
                   4: ("Active_Repost", 2)}


def test_mark_reposts_leaves_the_master_where_it_is(spark):
    master = spark.createDataFrame([("a", "Sold"), ("b", "Active"), (None, "Active")], "link string, status string")
    matches = spark.createDataFrame([("b", "a")], "new_seq string, sold_seq string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = reposts.mark_reposts(master, matches, key="link")
        plan = marked._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan
        assert {tuple(r) for r in marked.collect()} == {("a", "Reshelved", None), ("b", "Active_Repost", "a"), (None, "Active", None)}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_candidates_are_written_before_they_are_matched(spark, monkeypatch):
    from lotwise.plans import master_file
    master = spark.createDataFrame(
        [(1, "2015 Honda Civic", "9000", "81234", "Red", "Sold", "2024-01-01", "2024-01-09"),
         (2, "2015 Honda Civic", "9000", "81234", "Red", "Active", "2024-01-10", None)],
        "ingest_seq long, listing_title string, price_cad string, kilometres string, colour string, "
        "status string, scrape_date string, sold_date string")
    files, matches = [], reposts.repost_matches
    monkeypatch.setattr(reposts, "repost_matches", lambda found: files.append(found.inputFiles()) or matches(found))
    marked = master_file.with_reposts(master)
    assert files[0]
    assert {r.ingest_seq: r.status for r in marked.collect()} == {1: "Reshelved", 2: "Active_Repost"}


def test_similarity_matches_difflib(spark):
    from lotwise.functions.similarity import title_ratio
    from pyspark.sql import functions as F
    pairs = [("abcd", "bcde"), ("", ""), ("2019 ford f-150", "2019 ford f150 xlt"), ("a" * 250, "ab" * 130),
             ("x" * 10, "x" * 300)]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(title_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [SequenceMatcher(None, a, b).ratio() for a, b in pairs]


def test_matches_on_stored_master_equal_all_pairs(spark, sf001):
    import datetime as dt
    from lotwise.plans import master_file
    raw = master_file.raw_master(spark, sf001)
    cands = reposts.repost_candidates(raw)
    rows = []
    for r in cands.collect():
        rows.append({"seq": r.ingest_seq, "title": r.listing_title, "km": r.kilometres, "price": r.price_cad,
                     "colour": r.colour, "status": r.status, "scrape_date": r.scrape_dt, "sold_date": r.sold_dt})
    today = max(r["scrape_date"] for r in rows if r["scrape_date"] is not None)
    assert isinstance(today, dt.date)
    expected = brute_force(rows, today)
    got = {(r.new_seq, r.sold_seq, r.score) for r in reposts.repost_matches(cands).collect()}
    assert expected and got == expected


def test_relisted_cars_equal_following_every_chain(spark):
    import datetime as dt
    rnd = random.Random(11)
    first = dt.date(2024, 1, 1)
    rows = []
    for i in range(500):
        scrape = first + dt.timedelta(days=rnd.randrange(30)) if rnd.random() < .95 else None
        sold = scrape + dt.timedelta(days=rnd.choice([0, 1, 2, 3, 6])) if scrape and rnd.random() < .8 else None
        rows.append({"seq": i + 1, "title": rnd.choice(["2019 Ford F-150 XLT", "2018 Toyota RAV4", "2018 Honda Civic", "nice truck 2019"]),
                     "km": rnd.choice(["65,123", "65,400 km", "91,001", "12345", None]), "price": rnd.choice(["24500.0", "25000", "abc", None]),
                     "colour": rnd.choice(["White", None, "Black"]), "link": rnd.choice([f"/v/{rnd.randrange(400)}", f" /v/{i} ", " ", None]),
                     "scrape_date": scrape, "sold_date": sold})
    ads = {}
    for r in rows:
        ads.setdefault((r["link"] or "").strip() or r["seq"], r)
    ads = {r["seq"]: r for r in ads.values()}
    dated = [r for r in ads.values() if r["scrape_date"]]
    before = {}
    for new, old, _ in all_pairs(dated, [r for r in dated if r["sold_date"]]):
        if ads[new]["scrape_date"] > ads[old]["scrape_date"]:
            before[new] = min(old, before.get(new, old))
    cars = {}
    for seq in before:
        start = seq
        while start in before:
            start = before[start]
        cars.setdefault(start, [start]).append(seq)
    number = lambda text: None if text in (None, "abc") else float(text)
    expected = set()
    for start, members in cars.items():
        last = max(members, key=lambda seq: (ads[seq]["scrape_date"], seq))
        days = (ads[last]["sold_date"] - ads[start]["scrape_date"]).days if ads[last]["sold_date"] else None
        expected.add((start, last, len(members), days, number(ads[start]["price"]), number(ads[last]["price"])))
    text = lambda day: str(day) if day else None
    schema = ("ingest_seq long, listing_title string, price_cad string, kilometres string, colour string, link string, "
              "scrape_date string, sold_date string")
    df = spark.createDataFrame([(r["seq"], r["title"], r["price"], r["km"], r["colour"], r["link"], text(r["scrape_date"]),
                                 text(r["sold_date"])) for r in rows], schema)
    got = reposts.relisted_cars(df).collect()
    assert max(len(members) for members in cars.values()) > 3
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert reposts.relisted_cars(spark.createDataFrame([], schema)).count() == 0
