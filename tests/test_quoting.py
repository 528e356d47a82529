import datetime as dt

from lotwise.operators.quoting import pricing_strategies, validate_quote_requests


def test_pricing_strategies(spark):
    quotes = spark.createDataFrame([(1, 24500.0), (2, None), (3, 10000.55)], "request_id long, predicted_price double")
    got = {(r.request_id, r.strategy): (r.asking_price, r.difference) for r in pricing_strategies(quotes).collect()}
    assert got[(1, "Quick Sale")] == (22050.0, -2450.0)
    assert got[(1, "Balanced")] == (24500.0, 0.0)
    assert got[(1, "Max Profit")] == (26460.0, 1960.0)
    assert got[(3, "Quick Sale")] == (9000.5, -1000.05)
    assert not any(k[0] == 2 for k in got)


def test_validate_quote_requests(spark):
    cols = ("request_id long, requested_at timestamp_ntz, year int, kilometres long, base_model string, trim string, "
            "city_name string, condition string, transmission string, drivetrain string, body_style string, "
            "colour string, seats string")
    ok = ["TOYOTA RAV4", "XLE", "Calgary", "USED", "AUTOMATIC", "ALL-WHEEL DRIVE (AWD)", "SUV, CROSSOVER",
          "WHITE EXTERIOR", "5 SEATS"]
    t = dt.datetime(2024, 1, 1)
    rows = [(1, t, 2019, 65000, *ok), (2, t, 1989, 65000, *ok), (3, t, 2019, 600000, *ok),
            (4, t, 2019, 65000, *ok[:2], None, *ok[3:]), (5, t, 2019, 65000, "RAV4", *ok[1:]),
            (6, t, 2019, 65000, *ok[:5], "AWD", *ok[6:])]
    req = spark.createDataFrame(rows, cols)
    vocab = spark.createDataFrame([("TOYOTA RAV4", "XLE")], "base_model string, trim string")
    got = {r.request_id: r.reason for r in validate_quote_requests(req, vocab).collect()}
    assert got == {1: None, 2: "year out of range", 3: "kilometres out of range", 4: "city required",
                   5: "base_model not offered", 6: "drivetrain not offered"}
