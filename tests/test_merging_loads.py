"""Loads that merge by link, and the crawl taken into the warehouse, against plain Python."""

import datetime as dt
import hashlib
import random

import pytest

from lotwise.operators import warehouse
from lotwise.plans import analytics
from lotwise.plans.warehouse_load import fresh_warehouse


def by_hand(records, rows, columns):
    """Merge ``rows`` into ``records`` (hash -> [id, row]); returns the changes."""
    latest, first = {}, {}
    for r in rows:
        h = r.link_url_hash
        first[h] = min(first.get(h, r.ingest_seq), r.ingest_seq)
        if h not in latest or r.ingest_seq > latest[h].ingest_seq:
            latest[h] = r
    changes = set()
    for h in sorted(latest, key=first.get):
        new = latest[h]
        if h not in records:
            records[h] = [max((i for i, _ in records.values()), default=0) + 1, new]
            changes.add((h, records[h][0], "INSERT", None))
        elif new.ingest_seq >= records[h][1].ingest_seq:
            differs = sorted(c for c in columns if records[h][1][c] != new[c])
            records[h][1] = new
            if differs:
                changes.add((h, records[h][0], "UPDATE", ",".join(differs)))
    return changes


def test_table_changes_tell_nulls_from_values(spark):
    before = spark.createDataFrame([(1, "a", None), (2, "b", 2), (3, None, 3), (4, "d", 4)], "k int, x string, y int")
    after = spark.createDataFrame([(1, "a", None), (2, None, 5), (3, None, 3), (5, "e", None)], "k int, x string, y int")
    found = {(r.k, r.operation, tuple(r.changed_columns or ())) for r in warehouse.table_changes(before, after, "k", ["y", "x"]).collect()}
    assert found == {(2, "UPDATE", ("x", "y")), (4, "DELETE", ()), (5, "INSERT", ())}
