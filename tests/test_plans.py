"""Physical plans of the heavy jobs: no cartesian products, pushed filters, pruned scans."""

import io
from contextlib import redirect_stdout

from lotwise.operators import reposts
from lotwise.plans import master_file


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_repost_join_is_an_equi_join(spark, sf001):
    cands = reposts.repost_candidates(master_file.raw_master(spark, sf001))
    plan = _plan(reposts.repost_matches(cands))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan
    # The only Python step is the title similarity (Arrow-batched), after the blocking join.
    import re
    udfs = set(re.findall(r"Arguments: \[(\w+)\(", plan.split("ArrowEvalPython", 1)[1])) if "ArrowEvalPython" in plan else set()
    assert "ArrowEvalPython" in plan and udfs <= {"score"}
    assert "BatchEvalPython" not in plan


def test_master_scan_prunes_columns(spark, sf001):
    plan = _plan(master_file.parse_kilometres(spark, sf001))
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and all("listing_title" not in line for line in read_schema)


def test_csv_keeps_padding(spark, tmp_path):
    from lotwise.sources.master import scan_listings_csv, write_listings_csv
    rows = [(" padded ", "a,b"), ("\tx", 'say "y" ')]
    write_listings_csv(spark.createDataFrame(rows, "title string, link string"), str(tmp_path / "out"))
    assert sorted(map(tuple, scan_listings_csv(spark, str(tmp_path / "out"), ["title", "link"]).collect())) == sorted(rows)
