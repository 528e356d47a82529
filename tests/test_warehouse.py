import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotwise.functions.ordering import dense_sequence
from lotwise.operators import quality, warehouse
from lotwise.operators.cleaning import TRANSFORMED_COLUMNS


def _valid(spark, rows):
    base = {"listing_title": "t", "price_cad": None, "kilometres": 100, "year": 2019,
            "link_url_hash": "h" * 64, "city_name": "EDMONTON", "scrape_date": dt.date(2024, 1, 1),
            "sold_date": None, "status": "ACTIVE", "condition": "USED", "transmission": "AUTOMATIC",
            "drivetrain": "AWD", "seats": "5 SEATS", "body_style": "SEDAN", "colour": "RED",
            "base_model": "FORD F-150", "trim": "XLT"}
    from decimal import Decimal
    data = []
    for r in rows:
        row = dict(base, **r)
        row["price_cad"] = Decimal(row["price_cad"] or "1000.00")
        data.append(tuple(row[c] for c in TRANSFORMED_COLUMNS))
    schema = ("ingest_seq long, listing_title string, price_cad decimal(15,2), kilometres long, year int, "
              "link_url_hash string, city_name string, scrape_date date, sold_date date, status string, "
              "condition string, transmission string, drivetrain string, seats string, body_style string, "
              "colour string, base_model string, trim string")
    return spark.createDataFrame(data, schema)


def test_dimensions_stable_and_idempotent(spark):
    first = _valid(spark, [{"ingest_seq": 5, "city_name": "CALGARY"}, {"ingest_seq": 2}, {"ingest_seq": 9,
                            "city_name": "RED DEER"}])
    dims = warehouse.load_dimensions(first)
    loc = {r.label: r.id for r in dims.where(F.col("dimension") == "location").collect()}
    assert loc == {"EDMONTON": 1, "CALGARY": 2, "RED DEER": 3}
    again = warehouse.load_dimensions(first, dims)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, dims.collect()))
    second = _valid(spark, [{"ingest_seq": 1, "city_name": "BANFF"}, {"ingest_seq": 3, "city_name": "CALGARY"}])
    grown = warehouse.load_dimensions(second, dims)
    loc2 = {r.label: r.id for r in grown.where(F.col("dimension") == "location").collect()}
    assert loc2 == {"EDMONTON": 1, "CALGARY": 2, "RED DEER": 3, "BANFF": 4}


def test_facts_numbered_in_ingest_order_and_keys_clean(spark):
    valid = _valid(spark, [{"ingest_seq": s, "link_url_hash": f"{s:064d}"} for s in [40, 3, 17, 8]])
    dims = warehouse.load_dimensions(valid)
    facts = warehouse.load_facts(valid, dims, vehicle_start=11, listing_start=1, status_start=101)
    got = [(r.ingest_seq, r.vehicle_id, r.listing_id, r.status_record_id) for r in facts.orderBy("ingest_seq").collect()]
    assert got == [(3, 11, 1, 101), (8, 12, 2, 102), (17, 13, 3, 103), (40, 14, 4, 104)]
    v, l, s = warehouse.split_facts(facts)
    assert warehouse.check_keys(dims, v, l, s).count() == 0
    broken = s.withColumn("status_id", F.lit(99))
    assert warehouse.check_keys(dims, v, l, broken).where(F.col("kind") == "orphan").count() == 1


def test_upsert_by_link_hash(spark):
    rows = [{"ingest_seq": 1, "link_url_hash": "a" * 64, "price_cad": "100.00"},
            {"ingest_seq": 2, "link_url_hash": "b" * 64},
            {"ingest_seq": 3, "link_url_hash": "a" * 64, "price_cad": "90.00"}]
    valid = _valid(spark, rows)
    dims = warehouse.load_dimensions(valid)
    once = warehouse.upsert_facts(None, valid, dims)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = warehouse.upsert_facts(once, valid, dims)
    got = {r.link_url_hash[0]: (r.vehicle_id, r.ingest_seq, float(r.price_cad)) for r in twice.collect()}
    assert got == {"a": (1, 3, 90.0), "b": (2, 2, 1000.0)}


def test_numbering_spreads_a_million_rows_over_many_tasks(spark):
    rows = spark.range(0, 1 << 20, 1, 4)
    numbered = dense_sequence(rows.withColumnRenamed("id", "k"), "k", "n").where("n = k + 1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 1 << 20 and max(sizes) < 1 << 19


def test_dense_sequence_spans_buckets(spark):
    df = spark.createDataFrame([(k,) for k in [5, 1, 1_000_000, 3, 2_000_001, 999_999]], "k long")
    out = [tuple(r) for r in dense_sequence(df, "k", "n", bucket_width=1000).orderBy("k").collect()]
    assert out == [(1, 1), (3, 2), (5, 3), (999_999, 4), (1_000_000, 5), (2_000_001, 6)]


def test_rules_partition_rows(spark):
    rows = [{"ingest_seq": 1, "price_cad": "0.00", "year": 0}, {"ingest_seq": 2, "kilometres": 123456},
            {"ingest_seq": 3, "status": "GONE"}, {"ingest_seq": 4}, {"ingest_seq": 5, "kilometres": -1},
            {"ingest_seq": 6, "transmission": "CVT"}]
    df = _valid(spark, rows)
    valid = {r.ingest_seq for r in quality.validate_listings(df).collect()}
    rejects = {r.ingest_seq: r.reject_reason for r in quality.reject_listings(df).collect()}
    assert valid == {4}
    assert rejects == {1: "Price_CAD out of range", 2: "Kilometres is a placeholder", 3: "Status invalid",
                       5: "Kilometres out of range", 6: "Transmission invalid"}
    counts = {r.item: r.rows for r in quality.rule_failure_counts(df).collect()}
    assert counts["passed"] == 1 and counts["rejected"] == 5 and counts["Year out of range"] == 1
    assert counts["Condition invalid"] == 0


def test_store_finds_existing_tables(spark, tmp_path):
    from lotwise.plans.warehouse_store import WarehouseStore
    store = WarehouseStore(spark, str(tmp_path / "wh"))
    store.replace("dimensions", spark.createDataFrame([("model", 1, "A")], "dimension string, id int, label string"))
    store.append("dimensions", spark.createDataFrame([("model", 2, "B")], "dimension string, id int, label string"))
    store.replace("dimensions", store.read("dimensions").where("id = 2"))
    reopened = WarehouseStore(spark, str(tmp_path / "wh"))
    assert reopened.tables() == ["dimensions"]
    assert [tuple(r) for r in reopened.read("dimensions").collect()] == [("model", 2, "B")]


def test_load_twice_keeps_dimensions_and_views_agree(spark, data_root):
    from lotwise.plans.warehouse_load import feature_view, fresh_warehouse, load_warehouse
    d = f"{data_root}/sf0.001"
    store = fresh_warehouse(spark)
    first = {r.item: r.value for r in load_warehouse(spark, d, store).summary.collect()}
    dims_before = sorted(map(tuple, store.read("dimensions").collect()))
    second = {r.item: r.value for r in load_warehouse(spark, d, store).summary.collect()}
    assert sorted(map(tuple, store.read("dimensions").collect())) == dims_before
    assert second["vehicles"] == 2 * first["vehicles"] and first["vehicles"] == first["valid_rows"]
    assert warehouse.check_keys(store.read("dimensions"), store.read("vehicles"), store.read("listings"),
                                store.read("listing_status")).count() == 0
    wide = feature_view(store)
    joined = (store.read("listings").join(store.read("vehicles").drop("ingest_seq"), "vehicle_id")
              .join(store.read("listing_status"), "listing_id"))
    assert wide.count() == joined.count() == 2 * first["valid_rows"]
    got = sorted((r.listing_id, r.kilometres, r.sold_date) for r in wide.collect())
    want = sorted((r.listing_id, r.kilometres, r.sold_date) for r in joined.collect())
    assert got == want
    audit = {(r.table_name, r.operation): r.row_count for r in store.read("audit_log").collect()}
    assert audit[("vehicles", "INSERT")] == first["valid_rows"]


def _load_counts(store):
    tables = ["vehicles", "listings", "listing_status", "listing_facts", "rejected_rows", "audit_log", "dimensions", "locations"]
    return {t: store.read(t).count() if store.exists(t) else 0 for t in tables}


def test_load_that_breaks_off_and_is_retried_leaves_no_duplicates(spark, data_root, monkeypatch):
    from lotwise.plans import warehouse_load as load
    from lotwise.plans.warehouse_store import WarehouseStore
    d = f"{data_root}/sf0.001"
    clean, store = load.fresh_warehouse(spark), load.fresh_warehouse(spark)
    load.load_warehouse(spark, d, clean)
    with monkeypatch.context() as broken:
        # Facts are written by then; distances aren't.
        broken.setattr(load.enrichment, "enrich_distances", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load.load_warehouse(spark, d, store)
    for seen in (store, WarehouseStore(spark, store.root)):
        assert {t for t, n in _load_counts(seen).items() if n} == {"rejected_rows"}
    retried = WarehouseStore(spark, store.root)
    load.load_warehouse(spark, d, retried)
    assert _load_counts(retried) == _load_counts(clean)
    ids = lambda s: sorted((r.vehicle_id, r.listing_id, r.ingest_seq) for r in s.read("listing_facts").collect())
    assert ids(retried) == ids(clean)


def test_violations_stop_the_load_when_asked_to(spark, data_root):
    from lotwise.plans import warehouse_load as load
    store = load.fresh_warehouse(spark)
    with pytest.raises(load.ConstraintViolation):
        load.load_warehouse(spark, f"{data_root}/sf0.001", store, on_violation="fail")
    counts = _load_counts(store)
    assert {t for t, n in counts.items() if n} == {"rejected_rows"} and store.read("constraint_violations").count() > 0
    load.load_warehouse(spark, f"{data_root}/sf0.001", store)
    assert store.read("rejected_rows").count() == counts["rejected_rows"]


def test_rows_keep_their_creation_time(spark, tmp_path):
    from lotwise.plans.warehouse_store import WarehouseStore
    store = WarehouseStore(spark, str(tmp_path / "wh"))
    store.replace("locations", spark.createDataFrame([(1, "a"), (2, "b")], "id int, city string"))
    first = {r.id: r.created_at for r in store.read("locations", stamps=True).collect()}
    store.replace("locations", spark.createDataFrame([(2, "B"), (3, "c")], "id int, city string"), key=["id"])
    rows = {r.id: r for r in store.read("locations", stamps=True).collect()}
    assert set(rows) == {2, 3} and rows[2].city == "B"
    assert rows[2].created_at == first[2] < rows[3].created_at


def test_declared_tables_show_what_is_stored(spark, data_root):
    from lotwise.plans import analytics, warehouse_load as load
    from lotwise.plans.warehouse_catalog import create_warehouse, object_counts
    from lotwise.plans.warehouse_store import read_view
    d, db = f"{data_root}/sf0.001", "lotwise_test_wh"
    store = load.fresh_warehouse(spark)
    assert len(create_warehouse(spark, store, db)) == 21
    assert {r.rows for r in object_counts(spark, db).collect()} == {0}
    with store.batch():
        load.load_warehouse(spark, d, store)
        assert spark.table(f"{db}.vehicles").count() == 0
    # The same rows as the queries give, by name.
    for view, query in [("listing_features", analytics.listing_features), ("days_to_sell", analytics.days_to_sell),
                        ("unknown_flags", analytics.unknown_flags)]:
        wanted = query(spark, d)
        found = read_view(spark, f"{db}.{view}").select(*wanted.columns)
        assert found.count() == wanted.count() > 0
        assert found.exceptAll(wanted).isEmpty()
    # Rows that a later load appends, and rows inserted by hand.
    once = spark.table(f"{db}.vehicles").count()
    load.load_warehouse(spark, d, store)
    assert spark.table(f"{db}.vehicles").count() == 2 * once
    assert spark.table(f"{db}.locations").count() == store.read("locations").count()
    for table in ["models", "trims", "conditions", "transmissions", "drivetrains", "body_styles", "colours", "seats"]:
        spark.sql(f"INSERT INTO {db}.{table} (id) VALUES (9999)")
        row = read_view(spark, f"{db}.{table}", "id = 9999").first()
        assert row.label == "UNKNOWN" and row.created_at is not None


def test_built_warehouse_returns_its_rows_by_name(spark, data_root):
    from lotwise.plans import analytics, enrichment
    d = f"{data_root}/sf0.001"
    found = {r.object_name: (r.kind, r.rows) for r in analytics.build_warehouse(spark, d).collect()}
    assert len(found) == 21 and sum(kind == "view" for kind, _ in found.values()) == 3
    facts = analytics.load_facts(spark, d).count()
    assert found["vehicles"][1] == found["listings"][1] == found["listing_status"][1] == found["listing_features"][1] == facts
    assert found["weather"][1] == enrichment.enrich_weather(spark, d).count()
    assert found["audit_log"][1] == analytics.audit_changes(spark, d).count()
    labels = {r.dimension: r["count"] for r in analytics.load_dimensions(spark, d).groupBy("dimension").count().collect()}
    assert (found["models"][1], found["locations"][1], found["seats"][1]) == (labels["model"], labels["location"], labels["seats"])


def test_store_registers_views(spark, tmp_path):
    from lotwise.plans.warehouse_store import WarehouseStore, read_view
    store = WarehouseStore(spark, str(tmp_path / "wh2"))
    store.replace("dimensions", spark.createDataFrame([("model", 1, "A"), ("trim", 1, "B")],
                                                      "dimension string, id int, label string"))
    assert store.register(prefix="t_") == ["t_dimensions"]
    assert read_view(spark, "t_dimensions", "dimension = 'trim'").count() == 1


def test_tables_are_written_with_methods_small_enough_to_compile(spark, tmp_path, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from lotwise.plans.warehouse_store import WarehouseStore
    limit, seen, write = "spark.sql.codegen.hugeMethodLimit", [], DataFrameWriter.parquet

    def spy(writer, *args, **kwargs):
        seen.append(spark.conf.get(limit, None))
        return write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    store = WarehouseStore(spark, str(tmp_path))
    assert store.replace("numbers", spark.range(3)).count() == 3
    assert seen == ["8000"] and spark.conf.get(limit, None) is None
    spark.conf.set(limit, "20000")
    try:
        store.replace("numbers", spark.range(3))
        assert seen[1:] == ["20000"] and spark.conf.get(limit, None) == "20000"
    finally:
        spark.conf.unset(limit)
